SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS hour_start, page_kind, count(*) AS attempts,
       count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (status = 429) AS throttled, failures / attempts AS failure_rate
FROM (SELECT DISTINCT race_id, page_kind, landed_at, attempt, status FROM landed_pages)
GROUP BY 1, 2
