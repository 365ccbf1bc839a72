SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM (SELECT * FROM races LEFT JOIN race_details USING (race_id) ORDER BY race_id LIMIT 5)
