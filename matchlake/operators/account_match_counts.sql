-- Appearances per account, each row read up to its first bot, anonymous dropped.
WITH used AS (
  SELECT row_number() OVER () AS rid, players FROM match_records
  WHERE match_id IS NOT NULL AND players IS NOT NULL
    AND len(list_filter(players, lambda p: p IS NULL)) = 0
),
pl AS (SELECT rid, unnest(players) AS p, generate_subscripts(players, 1) AS pos FROM used),
firstbot AS (SELECT rid, min(pos) AS b FROM pl WHERE p.account_id IS NULL GROUP BY rid)
SELECT p.account_id AS account_id, count(*)::BIGINT AS matches
FROM pl LEFT JOIN firstbot USING (rid)
WHERE (b IS NULL OR pos < b) AND p.account_id <> 4294967295
GROUP BY 1
