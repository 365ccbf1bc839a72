SELECT meeting_id, meeting_total_prize AS declared_total, count(race_id) AS race_count,
       count(total_prize) AS priced_races, sum(total_prize) AS race_total,
       CASE WHEN declared_total IS NULL OR isnan(declared_total) OR declared_total <= 0 THEN 'undeclared'
            WHEN race_count = 0 OR priced_races < race_count THEN 'incomplete'
            WHEN abs(declared_total - race_total) < 0.005 THEN 'match' ELSE 'mismatch' END AS status
FROM meetings
LEFT JOIN typed_races USING (meeting_id)
GROUP BY meeting_id, meeting_total_prize
