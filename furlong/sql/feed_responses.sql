WITH documents AS (
    SELECT DISTINCT feed_date, landed_at, attempt, try_cast(coalesce(nullif(body, ''), '{}') AS JSON) AS document
    FROM landed_feed
    WHERE feed_date BETWEEN '2015-01-01' AND '2025-06-30'
), grouped AS (
    SELECT *, json_extract(document, '$.data.meetingsGrouped[*]') AS groups FROM documents
), listed AS (
    SELECT *, [g FOR g IN groups IF lower(g ->> 'group') = 'australia'][1] AS listing FROM grouped
)
SELECT *, json_extract(listing, '$.meetings[*]') AS meetings,
       json_extract(listing, '$.meetings[*].events[*]') AS events,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_array_length(document, '$.errors') > 0 THEN 'api_errors'
            WHEN listing IS NULL THEN 'group_missing'
            WHEN len(meetings) = 0 THEN 'meetings_empty' END AS failure,
       list_contains(flatten([json_type(listing, '$.meetings[*]'),
                              json_type(listing, '$.meetings[*].venue'),
                              json_type(listing, '$.meetings[*].venue.country'),
                              json_type(listing, '$.meetings[*].events'),
                              json_type(listing, '$.meetings[*].events[*]'),
                              json_type(listing, '$.meetings[*].events[*].trackCondition')]), 'NULL') AS has_null
FROM listed
