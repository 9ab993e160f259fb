-- Matches, co-op matches and mean length per UTC start hour.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1)
SELECT make_timestamp((epoch_us(start_time) // 3600000000) * 3600000000) AS start_hour,
       count(*)::BIGINT AS matches, count_if(coalesce(lobby_type = 4, false))::BIGINT AS coop_matches,
       avg(duration)::DOUBLE AS avg_duration
FROM u WHERE start_time IS NOT NULL GROUP BY 1
