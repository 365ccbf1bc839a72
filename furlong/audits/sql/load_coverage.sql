SELECT coalesce(strftime(day, '%Y-%m'), 'unknown') AS month, coalesce(state, 'unknown') AS state,
       count(*) AS race_count,
       count(*) FILTER (is_abandoned) AS abandoned,
       count(*) FILTER (race_id IN (SELECT race_id FROM race_details)) AS with_details,
       count(*) FILTER (has_runners) AS with_runners,
       count(*) FILTER (is_missing) AS missing,
       count(*) FILTER (is_missing AND race_id IN (SELECT race_id FROM landed_pages WHERE status = 200))
           AS missing_with_pages
FROM (
    SELECT *, NOT has_runners AND is_abandoned IS NOT TRUE AS is_missing
    FROM (SELECT *, race_id IN (SELECT race_id FROM horse_results) AS has_runners FROM races)
)
LEFT JOIN meeting_days USING (meeting_id)
GROUP BY 1, 2
