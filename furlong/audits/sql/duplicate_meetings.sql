SELECT meeting_id, venue_key, day, count(*) OVER (PARTITION BY venue_key, day) AS group_size, runner_count,
       first(meeting_id) OVER (PARTITION BY venue_key, day ORDER BY runner_count DESC, meeting_id) AS keep_id
FROM (
    SELECT *, regexp_replace(venue, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS venue_key,
           (SELECT count(*) FROM horse_results h WHERE h.meeting_id = m.meeting_id) AS runner_count
    FROM meeting_days m
)
WHERE venue_key <> '' AND day IS NOT NULL
QUALIFY group_size > 1
