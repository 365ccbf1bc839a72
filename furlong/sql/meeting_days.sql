SELECT meeting_id, slug,
       CASE WHEN regexp_full_match(date_utc, '\d{4}-\d{2}-\d{2}') THEN try_cast(date_utc AS DATE) END AS day,
       (year(day) - (month(day) < 8)::INT)::INT AS season,
       lower(nullif(name, '')) AS venue,
       lower(nullif(state, '')) AS state,
       lower(nullif(rail_position, '')) AS rail
FROM meetings
