-- One row per non-null player with side, outcome, bot and abandoned flags.
WITH pl AS (
  SELECT match_id, match_seq_num, radiant_win, unnest(players) AS p,
         generate_subscripts(players, 1) - 1 AS position
  FROM match_records WHERE players IS NOT NULL
)
SELECT match_id, match_seq_num, position::INTEGER AS position, p.account_id AS account_id,
       p.hero_id AS hero_id, p.player_slot AS player_slot,
       (p.player_slot & 128) = 0 AS is_radiant,
       ((p.player_slot & 128) = 0) = radiant_win AS won,
       p.leaver_status IS NULL AS is_bot,
       coalesce(p.leaver_status = 2, false) AS abandoned
FROM pl WHERE p IS NOT NULL
