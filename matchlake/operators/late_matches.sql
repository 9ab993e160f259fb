-- Matches starting more than an hour behind the latest start earlier in the feed.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1),
d AS (
  SELECT match_seq_num, match_id, start_time,
         max(start_time) OVER (ORDER BY match_seq_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM u WHERE start_time IS NOT NULL
)
SELECT match_seq_num, match_id, start_time,
       ((epoch_us(ahead) - epoch_us(start_time)) // 1000000)::BIGINT AS lag_seconds
FROM d WHERE epoch_us(ahead) - epoch_us(start_time) > 3600000000
