SELECT * EXCLUDE (errors, meetings, events), len(meetings)::INT AS meeting_count, len(events)::INT AS race_count
FROM feed_runs
