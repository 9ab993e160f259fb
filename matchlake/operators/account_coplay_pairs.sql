-- Pairs of named accounts on the same side, with their joint record.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1),
pl AS (SELECT match_seq_num, radiant_win, unnest(players) AS p FROM u
       WHERE players IS NOT NULL AND radiant_win IS NOT NULL),
n AS (
  SELECT DISTINCT match_seq_num, radiant_win, (p.player_slot & 128) = 0 AS is_radiant,
         p.account_id AS account_id
  FROM pl WHERE p IS NOT NULL AND p.account_id IS NOT NULL AND p.account_id <> 4294967295
    AND p.player_slot IS NOT NULL
)
SELECT a.account_id AS account_a, b.account_id AS account_b,
       count(*)::BIGINT AS matches_together,
       count_if(a.is_radiant = a.radiant_win)::BIGINT AS wins_together
FROM n a JOIN n b ON a.match_seq_num = b.match_seq_num AND a.is_radiant = b.is_radiant
  AND a.account_id < b.account_id
GROUP BY 1, 2 HAVING count(*) >= 3
