WITH readings AS (
    SELECT race_id, raw_number, column_name, reading
    FROM (
        SELECT race_id, raw_number, original_weight AS weight, pos_400 AS position_400m, pos_800 AS position_800m,
               finish_position, running_number, barrier, age, margin, sp, best_win, prize, avg_earn,
               win_percent, place_percent, tj_win_percent, roi
        FROM typed_runners
        WHERE load_id IS NULL
    ) UNPIVOT INCLUDE NULLS (reading FOR column_name IN (COLUMNS(* EXCLUDE (race_id, raw_number))))
), texts AS (
    SELECT *, regexp_replace(raw_text, '[\s\p{Z}]', ' ', 'g') AS spaced
    FROM (
        SELECT * EXCLUDE (meeting_id, name, sex, trainer, jockey, sire, dam, flucs, sire_all, sire_dry, sire_wet,
                          sire_starts, form_letters, last_race, last_win),
               running_number AS raw_number
        FROM horse_results
    ) UNPIVOT (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (race_id, raw_number))))
)
SELECT column_name, raw_text, count(*) AS row_count
FROM texts
LEFT JOIN readings USING (race_id, raw_number, column_name)
WHERE raw_text <> '' AND CASE
    WHEN readings.column_name IS NOT NULL THEN reading IS NULL
    WHEN column_name = 'rating' THEN NOT regexp_full_match(spaced, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})? *')
    WHEN column_name = 'last_10' THEN NOT regexp_matches(raw_text, '[0-9FLXflx]')
    ELSE NOT regexp_full_match(spaced, ' *\d+ *: *\d+ *- *\d+ *- *\d+ *') END
GROUP BY ALL
