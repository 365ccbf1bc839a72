SELECT * EXCLUDE (feed_date, landed_at, attempt, meeting_position, events)
FROM (SELECT * FROM meetings UNION ALL BY NAME SELECT * FROM fed_meetings WHERE meeting_id <> '')
QUALIFY row_number() OVER (PARTITION BY meeting_id ORDER BY landed_at NULLS FIRST, feed_date, meeting_position) = 1
