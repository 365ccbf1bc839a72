SELECT h.race_id, raw_number, h.name, h.sp, count(*) OVER (PARTITION BY h.race_id) AS race_offenders,
       (SELECT count(*) FROM horse_results field WHERE field.race_id = h.race_id) AS race_runners
FROM horse_results h
JOIN typed_runners t ON t.race_id = h.race_id AND raw_number = h.running_number AND load_id IS NULL
WHERE h.sp NOT IN ('', '-') AND t.sp IS NULL
