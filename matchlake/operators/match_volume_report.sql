WITH m AS (
  SELECT DISTINCT ON (match_seq_num) lobby_type, game_mode, cluster, (start_time AT TIME ZONE 'UTC')::DATE AS start_day, duration
  FROM match_records
)
SELECT concat_ws(',',
         CASE WHEN grouping(lobby_type) = 0 THEN 'lobby_type' END, CASE WHEN grouping(game_mode) = 0 THEN 'game_mode' END,
         CASE WHEN grouping(cluster) = 0 THEN 'cluster' END, CASE WHEN grouping(start_day) = 0 THEN 'start_day' END) AS level,
       lobby_type, game_mode, cluster, start_day, count(*) AS matches, sum(duration)::BIGINT AS play_seconds
FROM m GROUP BY CUBE (lobby_type, game_mode, cluster, start_day)
