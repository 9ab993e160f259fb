-- Share of used matches in which each hero appears.
WITH used AS (
  SELECT row_number() OVER () AS rid, * FROM match_records
  WHERE lobby_type IS NOT NULL AND lobby_type <> 4 AND radiant_win IS NOT NULL
    AND players IS NOT NULL
    AND len(list_filter(players, lambda p: p IS NULL OR p.hero_id IS NULL OR p.player_slot IS NULL)) = 0
),
pl AS (SELECT DISTINCT rid, unnest(players).hero_id AS hero_id FROM used)
SELECT hero_id, count(*)::BIGINT AS matches,
       count(*)::DOUBLE / (SELECT count(*) FROM used) AS pick_rate
FROM pl GROUP BY 1
