-- Counters of the fifth-pick rules.
WITH r AS (
  SELECT *, (lobby_type IN (0, 2) AND radiant_win IS NOT NULL AND players IS NOT NULL
    AND len(list_filter(players, lambda p: p IS NULL OR p.hero_id IS NULL OR p.player_slot IS NULL
        OR p.player_slot NOT IN (0, 1, 2, 3, 4, 128, 129, 130, 131, 132))) = 0) AS used
  FROM match_records
)
SELECT count_if(lobby_type = 4)::BIGINT AS coop_matches,
       count_if(lobby_type = 2)::BIGINT AS tournament_matches,
       count_if(lobby_type IS NOT NULL AND lobby_type NOT IN (0, 2, 4))::BIGINT AS other_lobby_matches,
       count_if(lobby_type IN (0, 2) AND NOT coalesce(used, false))::BIGINT AS skipped,
       coalesce(sum(CASE WHEN used THEN len(list_filter(players, lambda p: p.leaver_status IS NULL)) END), 0)::BIGINT AS bot_players,
       coalesce(sum(CASE WHEN used THEN len(list_filter(players, lambda p: p.leaver_status = 2)) END), 0)::BIGINT AS abandoned_players
FROM r
