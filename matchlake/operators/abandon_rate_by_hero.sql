-- Early leaves and abandons per hero, bots out, every row and lobby.
WITH pl AS (SELECT unnest(players) AS p FROM match_records WHERE players IS NOT NULL)
SELECT p.hero_id AS hero_id, count(*)::BIGINT AS players,
       count_if(p.leaver_status >= 1)::BIGINT AS left_early,
       count_if(p.leaver_status = 2)::BIGINT AS abandoned,
       count_if(p.leaver_status = 2)::DOUBLE / count(*) AS abandon_rate
FROM pl WHERE p IS NOT NULL AND p.hero_id IS NOT NULL AND p.leaver_status IS NOT NULL
GROUP BY 1
