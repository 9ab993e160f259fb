-- Counters of the win-rate rules.
WITH r AS (
  SELECT *, (lobby_type IS NOT NULL AND lobby_type <> 4 AND radiant_win IS NOT NULL
    AND players IS NOT NULL
    AND len(list_filter(players, lambda p: p IS NULL OR p.hero_id IS NULL OR p.player_slot IS NULL)) = 0) AS used
  FROM match_records
)
SELECT count_if(lobby_type = 4)::BIGINT AS coop_matches,
       count_if(lobby_type = 2)::BIGINT AS tournament_matches,
       count_if(NOT used AND (lobby_type IS NULL OR lobby_type <> 4))::BIGINT AS skipped,
       coalesce(sum(CASE WHEN used THEN len(list_filter(players, lambda p: p.leaver_status IS NULL)) END), 0)::BIGINT AS bot_players,
       coalesce(sum(CASE WHEN used THEN len(list_filter(players, lambda p: p.leaver_status = 2)) END), 0)::BIGINT AS abandoned_players
FROM r
