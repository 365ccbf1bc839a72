SELECT stage, unit, landed_at, item, tries, reason,
       printf('Error on %s after %d tries: %s', unit, tries, detail) AS message
FROM (
    SELECT 'feed' AS stage, feed_date::VARCHAR AS unit, landed_at, '' AS item, attempt AS tries, outcome AS reason,
           concat(outcome, ' among ' || to_json(groups_seen), ' ' || to_json(errors)) AS detail
    FROM feed_runs
    WHERE outcome <> 'loaded'
    UNION ALL
    SELECT 'feed', feed_date::VARCHAR, landed_at,
           concat('meetings[', meeting_position, ']', '.events[' || event_position || ']') AS item,
           attempt, 'missing_id', 'missing_id at ' || item
    FROM (
        SELECT * FROM fed_meetings WHERE coalesce(meeting_id, '') = ''
        UNION ALL BY NAME
        SELECT * FROM fed_races WHERE coalesce(race_id, '') = ''
    )
    UNION ALL
    SELECT 'pages', concat(meeting_slug, '/', race_slug), landed_at, race_id, coalesce(tries, 0), outcome,
           concat('no ', failed_kind, ' page', ', status ' || last_status)
    FROM page_runs
    WHERE outcome = 'incomplete'
)
