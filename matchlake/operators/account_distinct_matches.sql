-- Appearances and distinct matches per named account, every row.
WITH pl AS (SELECT match_seq_num, unnest(players) AS p FROM match_records WHERE players IS NOT NULL)
SELECT p.account_id AS account_id, count(*)::BIGINT AS appearances,
       count(DISTINCT match_seq_num)::BIGINT AS distinct_matches
FROM pl WHERE p IS NOT NULL AND p.account_id IS NOT NULL AND p.account_id <> 4294967295
GROUP BY 1
