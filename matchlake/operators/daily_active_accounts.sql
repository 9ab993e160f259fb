-- Matches, distinct named accounts and anonymous places per UTC start day.
WITH u AS (SELECT *, CAST(timezone('UTC', start_time) AS DATE) AS start_day FROM match_records
           WHERE start_time IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1),
pl AS (SELECT start_day, unnest(players) AS p FROM u WHERE players IS NOT NULL),
d AS (SELECT start_day, count(*)::BIGINT AS matches FROM u GROUP BY 1),
a AS (SELECT start_day,
             count(DISTINCT CASE WHEN p.account_id <> 4294967295 THEN p.account_id END)::BIGINT AS active_accounts,
             count_if(p.account_id = 4294967295)::BIGINT AS anonymous_players
      FROM pl WHERE p IS NOT NULL GROUP BY 1)
SELECT d.start_day, d.matches, coalesce(a.active_accounts, 0)::BIGINT AS active_accounts,
       coalesce(a.anonymous_players, 0)::BIGINT AS anonymous_players
FROM d LEFT JOIN a USING (start_day)
