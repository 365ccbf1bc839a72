SELECT s.race_id, raw_number, horse, day, lag(day) OVER by_horse AS previous_day, printed_starts,
       lag(printed_starts) OVER by_horse AS previous_starts, printed_starts - previous_starts - 1 AS unseen_starts
FROM starts s
JOIN (
    SELECT race_id, running_number AS raw_number,
           try_cast(regexp_extract(regexp_replace(career, '[\s\p{Z}]', ' ', 'g'),
               '^ *(\d+) *: *\d+ *- *\d+ *- *\d+ *$', 1) AS INT) AS printed_starts
    FROM horse_results
) USING (race_id, raw_number)
WHERE horse IS NOT NULL AND day IS NOT NULL AND printed_starts IS NOT NULL
WINDOW by_horse AS (PARTITION BY horse ORDER BY day, race_id, raw_number)
QUALIFY unseen_starts <> 0
