SELECT r.* EXCLUDE (feed_date, landed_at, attempt, meeting_position, event_position),
       feed_date, landed_at, attempt, meeting_name
FROM fed_races r
LEFT JOIN (
    SELECT meeting_id, first(name ORDER BY landed_at NULLS FIRST, feed_date, meeting_position) AS meeting_name
    FROM (SELECT * FROM meetings UNION ALL BY NAME SELECT * FROM fed_meetings WHERE meeting_id <> '')
    GROUP BY meeting_id
) USING (meeting_id)
WHERE race_id <> '' AND race_id NOT IN (SELECT race_id FROM races)
QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY landed_at, feed_date, meeting_position, event_position) = 1
