-- Match length statistics per game mode.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1)
SELECT game_mode, count(*)::BIGINT AS matches, count(duration)::BIGINT AS timed,
       min(duration)::INTEGER AS min_duration, max(duration)::INTEGER AS max_duration,
       avg(duration)::DOUBLE AS avg_duration
FROM u GROUP BY 1
