SELECT state, season, jockey,
       rank() OVER (PARTITION BY state, season ORDER BY wins DESC, seconds DESC, thirds DESC)::INT AS standing,
       rides, wins, seconds, thirds, wins / rides AS strike_rate
FROM (
    SELECT state, season, jockey, count(*) AS rides, count(*) FILTER (place = 1) AS wins,
           count(*) FILTER (place = 2) AS seconds, count(*) FILTER (place = 3) AS thirds
    FROM starts
    WHERE day IS NOT NULL AND jockey IS NOT NULL AND state IS NOT NULL
    GROUP BY ALL
)
QUALIFY standing <= 10 AND wins > 0
