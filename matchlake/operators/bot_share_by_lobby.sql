-- Player places and bot places per lobby type.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1),
pl AS (SELECT lobby_type, match_seq_num, unnest(players) AS p FROM u WHERE players IS NOT NULL),
c AS (SELECT lobby_type, count(*) AS players,
             count_if(p.account_id IS NULL AND p.leaver_status IS NULL) AS bot_players
      FROM pl WHERE p IS NOT NULL GROUP BY 1),
m AS (SELECT lobby_type, count(*)::BIGINT AS matches FROM u GROUP BY 1)
SELECT m.lobby_type, m.matches, coalesce(c.players, 0)::BIGINT AS players,
       coalesce(c.bot_players, 0)::BIGINT AS bot_players,
       CASE WHEN coalesce(c.players, 0) = 0 THEN NULL ELSE c.bot_players::DOUBLE / c.players END AS bot_share
FROM m LEFT JOIN c ON m.lobby_type IS NOT DISTINCT FROM c.lobby_type
