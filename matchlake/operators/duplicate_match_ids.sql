-- Match ids on two or more rows, with copies and distinct sequence numbers.
SELECT match_id, count(*)::BIGINT AS copies, count(DISTINCT match_seq_num)::BIGINT AS distinct_seq
FROM match_records WHERE match_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
