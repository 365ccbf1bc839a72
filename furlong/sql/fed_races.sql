SELECT feed_date, landed_at, attempt, meeting_position, event_position,
       e ->> 'id' AS race_id, meeting_id, e ->> 'slug' AS slug, e ->> 'eventNumber' AS event_number,
       e ->> 'name' AS name, try_cast(regexp_extract(e ->> 'distance', '^\s*[+-]?\d+(\.0*)?\s*$') AS INT) AS distance,
       e ->> 'eventClass' AS event_class, e ->> 'groupType' AS group_type, e ->> 'trackType' AS track_type,
       e ->> 'startTime' AS start_time, e ->> 'endTime' AS end_time,
       e ->> '$.trackCondition.overall' AS track_condition_overall,
       e ->> '$.trackCondition.rating' AS track_condition_rating,
       e ->> '$.trackCondition.surface' AS track_condition_surface,
       CASE WHEN json_type(e, '$.isAbandoned') = 'BOOLEAN' THEN (e ->> 'isAbandoned') = 'true' END AS is_abandoned,
       try_cast(regexp_extract(e ->> 'placeWinners', '^\s*[+-]?\d+(\.0*)?\s*$') AS INT) AS place_winners
FROM (
    SELECT feed_date, landed_at, attempt, meeting_position, meeting_id,
           unnest(events) AS e, unnest(range(len(events))) AS event_position
    FROM fed_meetings
)
