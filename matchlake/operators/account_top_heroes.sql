-- Each named account's three most played heroes.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1),
pl AS (SELECT unnest(players) AS p FROM u WHERE players IS NOT NULL),
g AS (
  SELECT p.account_id AS account_id, p.hero_id AS hero_id, count(*)::BIGINT AS games FROM pl
  WHERE p IS NOT NULL AND p.account_id IS NOT NULL AND p.account_id <> 4294967295 AND p.hero_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT account_id, rank::INTEGER AS rank, hero_id, games FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY games DESC, hero_id ASC) AS rank FROM g
) WHERE rank <= 3
