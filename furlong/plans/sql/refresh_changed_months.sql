WITH later AS (
    SELECT * EXCLUDE (load_id, landed_at) FROM current_runners
), versions AS (
    SELECT *, 'before' AS side FROM horse_results
    UNION ALL SELECT *, 'after' FROM later
    UNION ALL SELECT *, 'changed' FROM (FROM horse_results EXCEPT FROM later)
    UNION ALL SELECT *, 'changed' FROM (FROM later EXCEPT FROM horse_results)
)
SELECT coalesce(strftime(day, '%Y-%m'), 'unknown') AS month,
       count(*) FILTER (side = 'before') AS rows_before,
       count(*) FILTER (side = 'after') AS rows_after,
       count(*) FILTER (side = 'after' AND regexp_matches(finish_position, '^0*1(\D|$)')) AS wins_after,
       bool_or(side = 'changed') AS rewritten
FROM versions
LEFT JOIN meeting_days USING (meeting_id)
GROUP BY ALL
