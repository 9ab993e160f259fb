-- Player lists that break the game's shape, one row per anomaly.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1),
pl AS (SELECT match_seq_num, unnest(players) AS p FROM u WHERE players IS NOT NULL AND len(players) > 0),
agg AS (
  SELECT match_seq_num,
    bool_or(p IS NULL) AS null_player,
    bool_or(p IS NOT NULL AND (p.player_slot IS NULL OR p.player_slot NOT IN (0,1,2,3,4,128,129,130,131,132))) AS bad_slot,
    count(p.player_slot) <> count(DISTINCT p.player_slot) AS repeated_slot,
    count(DISTINCT CASE WHEN p.player_slot IN (0,1,2,3,4) THEN p.player_slot END) < 5
      OR count(DISTINCT CASE WHEN p.player_slot IN (128,129,130,131,132) THEN p.player_slot END) < 5 AS short_side,
    count(CASE WHEN p.hero_id <> 0 THEN p.hero_id END) <> count(DISTINCT CASE WHEN p.hero_id <> 0 THEN p.hero_id END) AS repeated_hero,
    bool_or(p IS NOT NULL AND (p.hero_id IS NULL OR p.hero_id = 0)) AS hero_zero,
    bool_or(p IS NOT NULL AND ((p.account_id IS NULL) <> (p.leaver_status IS NULL))) AS half_bot
  FROM pl GROUP BY 1
),
flags AS (
  SELECT match_seq_num, 'null_player' AS anomaly FROM agg WHERE null_player
  UNION ALL SELECT match_seq_num, 'bad_slot' FROM agg WHERE bad_slot
  UNION ALL SELECT match_seq_num, 'repeated_slot' FROM agg WHERE repeated_slot
  UNION ALL SELECT match_seq_num, 'short_side' FROM agg WHERE short_side
  UNION ALL SELECT match_seq_num, 'repeated_hero' FROM agg WHERE repeated_hero
  UNION ALL SELECT match_seq_num, 'hero_zero' FROM agg WHERE hero_zero
  UNION ALL SELECT match_seq_num, 'half_bot' FROM agg WHERE half_bot
  UNION ALL SELECT match_seq_num, 'no_players' FROM u WHERE players IS NULL OR len(players) = 0
)
SELECT f.match_seq_num, f.anomaly, u.match_id FROM flags f JOIN u USING (match_seq_num)
