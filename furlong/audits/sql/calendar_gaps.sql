WITH days AS (
    SELECT moment::DATE AS day,
           EXISTS (SELECT 1 FROM meetings WHERE date_utc = strftime(moment, '%Y-%m-%d')) AS covered,
           EXISTS (SELECT 1 FROM landed_feed WHERE feed_date = moment) AS landed
    FROM generate_series(DATE '2015-01-01', DATE '2025-06-30', INTERVAL 1 DAY) calendar(moment)
)
SELECT min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days, sum(landed::INT)::INT AS landed_days
FROM (SELECT *, sum(covered::INT) OVER (ORDER BY day) AS covered_so_far FROM days)
WHERE NOT covered
GROUP BY covered_so_far
