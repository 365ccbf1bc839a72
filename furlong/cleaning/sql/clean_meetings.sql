SELECT meeting_id, lower(name) AS name, slug,
       try_cast(regexp_extract(date_utc, '^\d{4}-\d\d-\d\d$') AS DATE) AS date_utc,
       lower(time_group) AS time_group,
       lower(regexp_replace(address, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS address,
       lower(state) AS state, lower(country) AS country, lower(rail_position) AS rail_position,
       if(track_comments = 'N/A', 'no comments', lower(track_comments)) AS track_comments, penetrometer,
       try_cast(regexp_extract(weather_last_updated, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$')
           AS TIMESTAMPTZ) AS weather_last_updated,
       lower(meeting_type) AS meeting_type, lower(meeting_category) AS meeting_category, meeting_total_prize
FROM (
    SELECT nullif(COLUMNS(* EXCLUDE (penetrometer, meeting_total_prize)), ''), penetrometer, meeting_total_prize
    FROM meetings
)
