WITH g AS (
  SELECT DISTINCT match_seq_num, start_time, p.account_id AS account_id,
         start_time + to_seconds(greatest(coalesce(duration, 0), 0)) AS ended
  FROM (SELECT match_seq_num, start_time, duration, unnest(players) AS p FROM match_records)
  WHERE start_time IS NOT NULL AND p.account_id IS NOT NULL AND p.account_id <> 4294967295
),
o AS (
  SELECT *, max(ended) OVER (PARTITION BY account_id ORDER BY start_time, match_seq_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM g
),
s AS (
  SELECT *, count_if(before IS NULL OR start_time > before + INTERVAL 1 HOUR)
            OVER (PARTITION BY account_id ORDER BY start_time, match_seq_num ROWS UNBOUNDED PRECEDING) AS n
  FROM o
)
SELECT account_id, min(start_time) AS session_start, max(ended) AS session_end, count(DISTINCT match_seq_num) AS matches
FROM s GROUP BY account_id, n
