WITH m AS (SELECT DISTINCT ON (match_seq_num) * FROM match_records),
g AS (
  SELECT match_seq_num, i, p.account_id AS account_id, ((p.player_slot & 128) = 0) = radiant_win AS won
  FROM (SELECT match_seq_num, radiant_win, unnest(players) AS p, generate_subscripts(players, 1) AS i FROM m)
  WHERE radiant_win IS NOT NULL AND p.account_id IS NOT NULL AND p.account_id <> 4294967295 AND p.player_slot IS NOT NULL
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY match_seq_num, i)
          - row_number() OVER (PARTITION BY account_id, won ORDER BY match_seq_num, i) AS run
  FROM g
),
s AS (
  SELECT account_id, count(*) AS games, min(match_seq_num) AS a, max(match_seq_num) AS b, min(run) AS run
  FROM n WHERE won GROUP BY account_id, run
),
best AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY games DESC, a, run) = 1)
SELECT account_id, coalesce(games, 0) AS longest_streak, a AS first_match_seq_num, b AS last_match_seq_num
FROM (SELECT DISTINCT account_id FROM g) LEFT JOIN best USING (account_id)
