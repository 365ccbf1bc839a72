SELECT meeting_id, race_id, day, m.slug AS meeting_slug, r.slug AS race_slug
FROM races r
JOIN meeting_days m USING (meeting_id)
WHERE day BETWEEN '2015-01-01' AND '2025-06-30'
