SELECT day::DATE AS feed_date, 'meetingsIndexByStartEndDate' AS operation_name,
       strftime(day, '{"startDate":"%Y-%m-%d","endDate":"%Y-%m-%d","limit":100}') AS variables,
       '{"persistedQuery":{"version":1,"sha256Hash":"' || repeat('0', 64) || '"}}' AS extensions,
       (SELECT count(DISTINCT landed_at) FROM landed_feed f WHERE f.feed_date = day) AS landed_runs
FROM generate_series(DATE '2015-01-01', DATE '2025-06-30', INTERVAL 1 DAY) days(day)
