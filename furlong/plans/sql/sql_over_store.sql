WITH moments AS (
    SELECT 'before' AS moment, race_id, meeting_id FROM races
    UNION ALL
    SELECT 'after', race_id, meeting_id
    FROM (SELECT * FROM races UNION ALL BY NAME SELECT * FROM race_loads WHERE race_id <> '')
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY landed_at NULLS FIRST, load_id) = 1
), fields AS (
    SELECT 'before' AS moment, * FROM horse_results UNION ALL BY NAME SELECT 'after' AS moment, * FROM current_runners
)
SELECT moment, race_id, date_utc, winning_time, count(running_number) AS runners, count(sire_all) AS with_sire_all,
       count(DISTINCT trainer) AS trainers, min(fields.name) FILTER (finish_position = '1st') AS winner
FROM moments
LEFT JOIN meetings USING (meeting_id)
LEFT JOIN race_details USING (race_id)
LEFT JOIN fields USING (moment, race_id)
GROUP BY ALL
