-- Each hero against each different enemy hero.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM match_records),
used AS (
  SELECT * FROM r
  WHERE lobby_type IN (0, 2) AND radiant_win IS NOT NULL AND players IS NOT NULL
    AND len(list_filter(players, lambda p: p IS NULL OR p.hero_id IS NULL OR p.player_slot IS NULL
        OR p.player_slot NOT IN (0, 1, 2, 3, 4, 128, 129, 130, 131, 132))) = 0
),
pl AS (SELECT rid, unnest(players) AS p, generate_subscripts(players, 1) AS pos FROM used),
last_in_slot AS (SELECT rid, p.player_slot AS slot, max_by(p.hero_id, pos) AS hero FROM pl GROUP BY 1, 2),
slots AS (SELECT u.rid, b.base, s.s FROM used u, (VALUES (0), (128)) b(base), (VALUES (0), (1), (2), (3), (4)) s(s)),
filled AS (
  SELECT slots.rid, base, coalesce(l.hero, 0) AS hero FROM slots
  LEFT JOIN last_in_slot l ON l.rid = slots.rid AND l.slot = slots.base + slots.s
),
lineups AS (SELECT rid, base, list_sort(list(hero)) AS lineup FROM filled GROUP BY 1, 2),
sides AS (
  SELECT l.rid, u.match_id, u.match_seq_num, l.base = 0 AS is_radiant,
         (l.base = 0) = u.radiant_win AS won, l.lineup
  FROM lineups l JOIN used u USING (rid)
),
h AS (SELECT DISTINCT rid, is_radiant, won, unnest(lineup) AS hero FROM sides)
SELECT a.hero::INTEGER AS hero, b.hero::INTEGER AS enemy_hero, count(*)::BIGINT AS games,
       count_if(a.won)::BIGINT AS wins, count_if(a.won)::DOUBLE / count(*) AS win_rate
FROM h a JOIN h b ON a.rid = b.rid AND a.is_radiant <> b.is_radiant AND a.hero <> b.hero
WHERE a.hero <> 0 AND b.hero <> 0
GROUP BY 1, 2
