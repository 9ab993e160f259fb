-- Matches, player places, co-op matches and mean length per cluster and UTC day.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1)
SELECT cluster, CAST(timezone('UTC', start_time) AS DATE) AS start_day, count(*)::BIGINT AS matches,
       coalesce(sum(CASE WHEN players IS NULL THEN 0 ELSE len(list_filter(players, lambda p: p IS NOT NULL)) END), 0)::BIGINT AS players,
       count_if(coalesce(lobby_type = 4, false))::BIGINT AS coop_matches, avg(duration)::DOUBLE AS avg_duration
FROM u WHERE start_time IS NOT NULL AND cluster IS NOT NULL GROUP BY 1, 2
