-- Mean kills, deaths, assists, gold per minute and pooled KDA per hero.
WITH pl AS (SELECT unnest(players) AS p FROM match_records WHERE players IS NOT NULL)
SELECT p.hero_id AS hero_id, count(*)::BIGINT AS players,
       avg(p.kills)::DOUBLE AS avg_kills, avg(p.deaths)::DOUBLE AS avg_deaths,
       avg(p.assists)::DOUBLE AS avg_assists, avg(p.gold_per_min)::DOUBLE AS avg_gold_per_min,
       (coalesce(sum(p.kills), 0) + coalesce(sum(p.assists), 0))::DOUBLE
         / greatest(1, coalesce(sum(p.deaths), 0)) AS kda
FROM pl WHERE p IS NOT NULL AND p.hero_id IS NOT NULL
GROUP BY 1
