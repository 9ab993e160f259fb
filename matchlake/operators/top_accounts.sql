-- The hundred named accounts with the most distinct matches.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1),
pl AS (SELECT match_seq_num, unnest(players) AS p FROM u WHERE players IS NOT NULL),
m AS (
  SELECT p.account_id AS account_id, count(DISTINCT match_seq_num)::BIGINT AS matches FROM pl
  WHERE p IS NOT NULL AND p.account_id IS NOT NULL AND p.account_id <> 4294967295 GROUP BY 1
)
SELECT rank::INTEGER AS rank, account_id, matches FROM (
  SELECT *, row_number() OVER (ORDER BY matches DESC, account_id ASC) AS rank FROM m
) WHERE rank <= 100
