SELECT feed_date, landed_at, attempt, meeting_position, json_extract(m, '$.events[*]') AS events,
       m ->> 'id' AS meeting_id, m ->> 'name' AS name, m ->> 'slug' AS slug, m ->> 'meetingDateUtc' AS date_utc,
       m ->> 'timeGroup' AS time_group, m ->> '$.venue.address' AS address, m ->> 'state' AS state,
       m ->> '$.venue.country.name' AS country, m ->> 'railPosition' AS rail_position,
       m ->> 'trackComments' AS track_comments,
       nullif(try_cast(m ->> 'penetrometer' AS DOUBLE), 'NaN') AS penetrometer,
       m ->> '$.venue.weatherLastUpdated' AS weather_last_updated, m ->> 'meetingType' AS meeting_type,
       m ->> 'meetingCategory' AS meeting_category,
       nullif(try_cast(m ->> 'totalPrizeMoney' AS DOUBLE), 'NaN') AS meeting_total_prize
FROM (
    SELECT feed_date, landed_at, attempt, unnest(meetings) AS m, unnest(range(len(meetings))) AS meeting_position
    FROM feed_runs
)
