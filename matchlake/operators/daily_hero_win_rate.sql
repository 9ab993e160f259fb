-- Hero win rates per UTC start day.
WITH used AS (
  SELECT * FROM match_records
  WHERE lobby_type IS NOT NULL AND lobby_type <> 4 AND radiant_win IS NOT NULL
    AND players IS NOT NULL AND start_time IS NOT NULL
    AND len(list_filter(players, lambda p: p IS NULL OR p.hero_id IS NULL OR p.player_slot IS NULL)) = 0
),
pl AS (SELECT CAST(timezone('UTC', start_time) AS DATE) AS start_day, radiant_win, unnest(players) AS p FROM used)
SELECT start_day, p.hero_id AS hero_id, count(*)::BIGINT AS games,
       count_if(((p.player_slot & 128) = 0) = radiant_win)::BIGINT AS wins,
       count_if(((p.player_slot & 128) = 0) = radiant_win)::DOUBLE / count(*) AS win_rate
FROM pl GROUP BY 1, 2
