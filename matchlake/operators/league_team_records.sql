-- Games and wins of each league team, names tidied of extra white space.
WITH u AS (SELECT * FROM match_records QUALIFY row_number() OVER (PARTITION BY match_seq_num) = 1),
e AS (
  SELECT radiant_name AS team, radiant_win AS won FROM u
  WHERE leagueid IS NOT NULL AND leagueid <> 0 AND radiant_win IS NOT NULL
  UNION ALL
  SELECT dire_name AS team, NOT radiant_win AS won FROM u
  WHERE leagueid IS NOT NULL AND leagueid <> 0 AND radiant_win IS NOT NULL
),
t AS (SELECT regexp_replace(trim(regexp_replace(team, '\s+', ' ', 'g')), '^ | $', '', 'g') AS team, won FROM e WHERE team IS NOT NULL)
SELECT team, count(*)::BIGINT AS games, count_if(won)::BIGINT AS wins FROM t WHERE team <> '' GROUP BY 1
