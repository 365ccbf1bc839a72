WITH attempts AS (
    SELECT DISTINCT race_id, landed_at, page_kind, attempt, status FROM landed_pages WHERE attempt BETWEEN 1 AND 5
), runs AS (
    SELECT race_id, landed_at, meeting_slug, race_slug,
           min(attempt) FILTER (page_kind = 'results' AND status = 200) AS results_attempt,
           min(attempt) FILTER (page_kind = 'overview' AND status = 200) AS overview_attempt,
           min(attempt) FILTER (page_kind = 'form' AND status = 200) AS form_attempt,
           CASE WHEN day IS NULL THEN NULL WHEN results_attempt IS NULL THEN 'results'
                WHEN overview_attempt IS NULL THEN 'overview' WHEN form_attempt IS NULL THEN 'form' END AS failed_kind,
           CASE WHEN day IS NULL THEN 'not_listed' WHEN failed_kind IS NULL THEN 'loaded' ELSE 'incomplete' END
               AS outcome
    FROM attempts
    LEFT JOIN listed_races USING (race_id)
    GROUP BY race_id, landed_at, day, meeting_slug, race_slug
)
SELECT *
FROM runs
LEFT JOIN (
    SELECT race_id, landed_at, page_kind AS failed_kind, max(attempt) AS tries,
           last(status ORDER BY attempt) AS last_status
    FROM attempts
    GROUP BY ALL
) USING (race_id, landed_at, failed_kind)
