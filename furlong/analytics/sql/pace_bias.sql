SELECT venue, coalesce(rail, 'unknown') AS rail,
       CASE WHEN p = 1 THEN 'leader' WHEN 3 * p <= n THEN 'on_pace' WHEN 3 * p <= 2 * n THEN 'midfield'
            ELSE 'back' END AS style,
       count(*) AS starts, count(*) FILTER (won) AS wins, avg(won::INT) AS strike_rate,
       avg(p - place) AS mean_places_gained
FROM (SELECT *, pos_800 AS p, count(*) OVER (PARTITION BY race_id) AS n FROM starts)
WHERE venue IS NOT NULL AND p BETWEEN 1 AND n
GROUP BY 1, 2, 3
