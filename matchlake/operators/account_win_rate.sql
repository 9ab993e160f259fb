-- Games, wins and win rate per named account, one row per match.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1),
pl AS (SELECT radiant_win, unnest(players) AS p FROM u WHERE players IS NOT NULL AND radiant_win IS NOT NULL)
SELECT p.account_id AS account_id, count(*)::BIGINT AS games,
       count_if(((p.player_slot & 128) = 0) = radiant_win)::BIGINT AS wins,
       count_if(((p.player_slot & 128) = 0) = radiant_win)::DOUBLE / count(*) AS win_rate
FROM pl WHERE p IS NOT NULL AND p.account_id IS NOT NULL AND p.account_id <> 4294967295
  AND p.player_slot IS NOT NULL
GROUP BY 1
