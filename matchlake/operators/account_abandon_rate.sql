-- Early leaves and abandons per named account.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1),
pl AS (SELECT unnest(players) AS p FROM u WHERE players IS NOT NULL)
SELECT p.account_id AS account_id, count(*)::BIGINT AS games,
       count_if(p.leaver_status >= 1)::BIGINT AS left_early,
       count_if(p.leaver_status = 2)::BIGINT AS abandoned,
       count_if(p.leaver_status = 2)::DOUBLE / count(*) AS abandon_rate
FROM pl WHERE p IS NOT NULL AND p.account_id IS NOT NULL AND p.account_id <> 4294967295
  AND p.leaver_status IS NOT NULL
GROUP BY 1
