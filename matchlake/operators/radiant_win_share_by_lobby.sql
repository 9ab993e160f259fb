-- Share of decided matches that Radiant won, per lobby type.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1)
SELECT lobby_type, count(*)::BIGINT AS matches, count_if(radiant_win)::BIGINT AS radiant_wins,
       count_if(radiant_win)::DOUBLE / count(*) AS radiant_share
FROM u WHERE lobby_type IS NOT NULL AND radiant_win IS NOT NULL GROUP BY 1
