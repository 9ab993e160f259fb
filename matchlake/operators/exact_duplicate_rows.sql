-- Groups of rows equal in every column.
SELECT match_seq_num, match_id, count(*)::BIGINT AS copies
FROM match_records
GROUP BY match_id, match_seq_num, start_time, duration, lobby_type, game_mode, radiant_win,
         cluster, leagueid, radiant_name, dire_name, players
HAVING count(*) >= 2
