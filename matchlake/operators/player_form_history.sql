-- Earlier games and wins of every named player at each game, overall and on the hero.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1),
pl AS (
  SELECT match_seq_num, radiant_win, players[i] AS p, (i - 1)::INT AS position
  FROM (SELECT *, unnest(range(1, len(players) + 1)) AS i FROM u WHERE players IS NOT NULL AND radiant_win IS NOT NULL)
),
g AS (
  SELECT match_seq_num, position, p.account_id AS account_id, p.hero_id AS hero_id,
         ((p.player_slot & 128) = 0) = radiant_win AS won
  FROM pl WHERE p IS NOT NULL AND p.account_id <> 4294967295 AND p.player_slot IS NOT NULL
)
SELECT match_seq_num, position, account_id, hero_id, won,
       (SELECT count(*) FROM g e WHERE e.account_id = g.account_id AND e.match_seq_num < g.match_seq_num)::BIGINT AS games_before,
       (SELECT count(*) FROM g e WHERE e.account_id = g.account_id AND e.match_seq_num < g.match_seq_num AND e.won)::BIGINT AS wins_before,
       CASE WHEN hero_id IS NOT NULL THEN (SELECT count(*) FROM g e WHERE e.account_id = g.account_id
         AND e.hero_id = g.hero_id AND e.match_seq_num < g.match_seq_num) END::BIGINT AS hero_games_before,
       CASE WHEN hero_id IS NOT NULL THEN (SELECT count(*) FROM g e WHERE e.account_id = g.account_id
         AND e.hero_id = g.hero_id AND e.match_seq_num < g.match_seq_num AND e.won) END::BIGINT AS hero_wins_before
FROM g
