-- First and last start, distinct matches and UTC days per named account.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1),
pl AS (SELECT match_seq_num, start_time, unnest(players) AS p FROM u
       WHERE players IS NOT NULL AND start_time IS NOT NULL)
SELECT p.account_id AS account_id, min(start_time) AS first_seen, max(start_time) AS last_seen,
       count(DISTINCT match_seq_num)::BIGINT AS matches,
       count(DISTINCT CAST(timezone('UTC', start_time) AS DATE))::BIGINT AS active_days
FROM pl WHERE p IS NOT NULL AND p.account_id IS NOT NULL AND p.account_id <> 4294967295
GROUP BY 1
