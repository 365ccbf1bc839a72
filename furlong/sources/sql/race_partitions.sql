SELECT strftime(day, '%Y-%m') AS month, count(*) AS races, min(race_id) AS first_id, max(race_id) AS last_id
FROM races LEFT JOIN meeting_days USING (meeting_id)
GROUP BY ALL
