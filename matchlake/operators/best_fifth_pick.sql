-- The three best fifth heroes per four among those played at least three times.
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
fifth AS (
  SELECT won, lineup, i.p AS p, lineup[i.p] AS fifth_hero,
         array_to_string(list_concat(lineup[1:i.p - 1], lineup[i.p + 1:5]), '.') AS four
  FROM sides, (VALUES (1), (2), (3), (4), (5)) i(p)
),
c AS (
  SELECT four, fifth_hero::INTEGER AS fifth_hero, count(*)::BIGINT AS games, count_if(won)::BIGINT AS wins
  FROM fifth WHERE fifth_hero <> 0 AND NOT list_contains(list_concat(lineup[1:p - 1], lineup[p + 1:5]), 0)
  GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT four, rank::INTEGER AS rank, fifth_hero, games, wins, win_rate FROM (
  SELECT *, wins::DOUBLE / games AS win_rate,
         row_number() OVER (PARTITION BY four ORDER BY wins::DOUBLE / games DESC, games DESC, fifth_hero ASC) AS rank
  FROM c
) WHERE rank <= 3
