SELECT * EXCLUDE (feed_date, landed_at, attempt, meeting_position, event_position)
FROM (SELECT * FROM races UNION ALL BY NAME SELECT * FROM fed_races WHERE race_id <> '')
QUALIFY row_number() OVER (
    PARTITION BY race_id ORDER BY landed_at NULLS FIRST, feed_date, meeting_position, event_position
) = 1
