WITH readings AS (
    SELECT race_id, running_number AS raw_number,
           [try_cast(regexp_extract(text, '^[\s\p{Z}]*([+-]?(\d+\.?\d*|\.\d+))[\s\p{Z}]*$', 1) AS DOUBLE)
               FOR text IN [replace(sire_all, '%', ''), replace(sire_dry, '%', ''), replace(sire_wet, '%', ''),
                            replace(sire_starts, ',', '')]] AS sire,
           regexp_extract(trim(regexp_replace(last_race, '[\s\p{Z}]', ' ', 'g')),
               '^(\d+|[A-Z]+)/(\d+) +(\d+)m, *(\d+)d$', ['place', 'field', 'metres', 'days']) AS last
    FROM horse_results
)
SELECT race_id, raw_number, sire[1] / 100 AS sire_all_rate, sire[2] / 100 AS sire_dry_rate,
       sire[3] / 100 AS sire_wet_rate,
       CASE WHEN sire[4] = floor(sire[4]) THEN try_cast(sire[4] AS INT) END AS sire_start_count,
       try_cast(last.place AS INT) AS last_race_place, try_cast(last.field AS INT) AS last_race_field_size,
       try_cast(last.metres AS INT) AS last_race_distance, try_cast(last.days AS INT) AS last_race_days_ago
FROM readings
