SELECT table_name, column_name, ordinal_position::INT AS position,
       replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
       list_position(key, column_name)::INT AS key_position,
       CASE WHEN column_name = 'meeting_id' AND table_name <> 'meetings' THEN 'meetings'
            WHEN column_name = 'race_id' AND table_name <> 'races' THEN 'races' END AS refers_to,
       table_rows
FROM information_schema.columns
JOIN (
    SELECT 'meetings' AS table_name, ['meeting_id'] AS key, count(*) AS table_rows FROM meetings
    UNION ALL SELECT 'races', ['race_id'], count(*) FROM races
    UNION ALL SELECT 'race_details', ['race_id'], count(*) FROM race_details
    UNION ALL SELECT 'horse_results', ['race_id', 'running_number'], count(*) FROM horse_results
) USING (table_name)
