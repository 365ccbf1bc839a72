WITH units AS (
    SELECT stage, unit, feed_date, count(*) AS failures, arg_max(message, line_id) AS last_message
    FROM logged_failures
    GROUP BY ALL
)
SELECT stage, unit, feed_date AS day, NULL::BIGINT AS open_races, failures, last_message
FROM units
WHERE stage = 'feed' AND NOT EXISTS (SELECT 1 FROM meeting_days m WHERE m.day = feed_date)
UNION ALL
SELECT stage, unit, min(day), count(*), failures, last_message
FROM races r
JOIN meeting_days m USING (meeting_id)
JOIN units ON unit = m.slug || '/' || r.slug
WHERE is_abandoned IS NOT TRUE AND race_id NOT IN (SELECT race_id FROM horse_results)
GROUP BY ALL
