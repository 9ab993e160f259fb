-- Typed matches in the half-open range [1040000000, 1060000000).
SELECT match_id, match_seq_num, start_time FROM match_records
WHERE match_seq_num >= 1040000000 AND match_seq_num < 1060000000
