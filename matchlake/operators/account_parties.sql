WITH m AS (SELECT DISTINCT ON (match_seq_num) * FROM match_records),
p AS (
  SELECT DISTINCT match_seq_num AS n, (p.player_slot & 128) = 0 AS side, radiant_win, p.account_id AS id
  FROM (SELECT match_seq_num, radiant_win, unnest(players) AS p FROM m)
  WHERE radiant_win IS NOT NULL AND p.account_id IS NOT NULL AND p.account_id <> 4294967295 AND p.player_slot IS NOT NULL
),
three AS (
  SELECT a.n, a.side, a.radiant_win, [a.id, b.id, c.id] AS ids
  FROM p a JOIN p b ON b.n = a.n AND b.side = a.side AND b.id > a.id JOIN p c ON c.n = a.n AND c.side = a.side AND c.id > b.id
),
four AS (SELECT t.n, t.side, t.radiant_win, list_append(ids, p.id) AS ids FROM three t JOIN p ON p.n = t.n AND p.side = t.side AND p.id > ids[3]),
five AS (SELECT t.n, t.side, t.radiant_win, list_append(ids, p.id) AS ids FROM four t JOIN p ON p.n = t.n AND p.side = t.side AND p.id > ids[4])
SELECT array_to_string(ids, '.') AS party, len(ids)::INT AS size, count(*) AS matches_together, count_if(side = radiant_win) AS wins_together
FROM (FROM three UNION ALL FROM four UNION ALL FROM five)
GROUP BY ids HAVING count(*) >= 3
