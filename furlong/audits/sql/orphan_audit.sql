SELECT link, coalesce(id, '') AS offending_id, count(*) AS row_count
FROM (
    SELECT 'races.meeting_id' AS link, meeting_id AS id FROM races ANTI JOIN meetings USING (meeting_id)
    UNION ALL SELECT 'horse_results.meeting_id', meeting_id FROM horse_results ANTI JOIN meetings USING (meeting_id)
    UNION ALL SELECT 'race_details.race_id', race_id FROM race_details ANTI JOIN races USING (race_id)
    UNION ALL SELECT 'horse_results.race_id', race_id FROM horse_results ANTI JOIN races USING (race_id)
    UNION ALL
    SELECT 'runner_meeting_mismatch', race_id
    FROM horse_results h
    JOIN races r USING (race_id)
    WHERE h.meeting_id IS DISTINCT FROM r.meeting_id
)
GROUP BY ALL
