WITH failed AS (
    SELECT *, landed_at - lag(landed_at) OVER (PARTITION BY page_kind ORDER BY landed_at) AS gap
    FROM (SELECT DISTINCT race_id, page_kind, landed_at, attempt FROM landed_pages WHERE status IS DISTINCT FROM 200)
)
SELECT page_kind, min(landed_at) AS first_at, max(landed_at) AS last_at, count(*) AS failures,
       count(DISTINCT race_id) AS races_hit
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTES) OVER (PARTITION BY page_kind ORDER BY landed_at) AS outage
    FROM failed
)
GROUP BY page_kind, outage
