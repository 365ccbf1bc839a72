WITH limits AS (
    SELECT stage, range::INT AS attempt_limit FROM (VALUES ('feed'), ('pages')) stages(stage), range(1, 11)
), attempts AS (
    SELECT 'feed' AS stage, feed_date::VARCHAR AS unit, landed_at, '' AS kind, attempt, failure IS NULL AS passes,
           failure IS NULL AND NOT coalesce(has_null, false) AS loads
    FROM feed_responses
    UNION
    SELECT 'pages', race_id, landed_at, page_kind, attempt, coalesce(status = 200, false),
           coalesce(status = 200, false) AND page_kind IN ('results', 'overview', 'form')
    FROM landed_pages SEMI JOIN listed_races USING (race_id)
), made AS (
    SELECT *, attempt BETWEEN 1 AND coalesce(
        min(attempt) FILTER (passes AND attempt > 0) OVER (PARTITION BY stage, unit, landed_at, kind), attempt) AS is_made
    FROM attempts
), runs AS (
    SELECT stage, attempt_limit, count(*) FILTER (is_made AND attempt <= attempt_limit) AS requests,
           count(*) FILTER (is_made AND attempt <= attempt_limit AND loads) = if(stage = 'feed', 1, 3) AS is_loaded
    FROM made JOIN limits USING (stage)
    GROUP BY stage, attempt_limit, unit, landed_at
)
SELECT stage, attempt_limit, count(is_loaded) AS runs, count(*) FILTER (is_loaded) AS loaded,
       loaded - lag(loaded, 1, 0) OVER (PARTITION BY stage ORDER BY attempt_limit) AS gained,
       coalesce(sum(requests), 0)::BIGINT AS requests
FROM limits LEFT JOIN runs USING (stage, attempt_limit)
GROUP BY stage, attempt_limit
