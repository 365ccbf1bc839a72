-- Stored runners and waiting loads alike; a stored row has no load_id.
WITH texts AS (
    SELECT *, barrier AS n_barrier, replace(age, 'yo', '') AS n_age, rtrim(margin, 'L') AS n_margin,
           sp AS n_sp, rating AS n_rating, trim(best_win, '$') AS n_best_win,
           regexp_replace(
               regexp_replace(coalesce(COLUMNS('^(.*_percent|roi)$'), ''), '^[\s\p{Z}]+|[\s\p{Z}]+$|%', '', 'g'),
               '^(|None|-|–|—)$', '0') AS 'n_\1',
           regexp_extract(upper(regexp_replace(COLUMNS('^(prize|avg_earn)$'), '^[\s\p{Z}]+|,', '', 'g')),
               '^\$?[\s\p{Z}]*(\d+(?:\.\d+)?)[\s\p{Z}]*([KM]?)[\s\p{Z}]*$', ['amount', 'unit']) AS 'money_\1',
           regexp_extract(weight, '\((\d+(?:\.\d+)?)kg(?: cd (\d+(?:\.\d+)?)kg)?\)', ['given', 'claimed']) AS kg,
           upper(regexp_replace(coalesce(nullif(form_letters, 'None'), ''), '[\s\p{Z}]', '', 'g')) AS codes,
           [CASE run WHEN '0' THEN 10 WHEN 'F' THEN 11 WHEN 'L' THEN 11 ELSE run::INT END
               FOR run IN regexp_extract_all(upper(coalesce(last_10, '')), '[0-9FL]')] AS scores
    FROM (SELECT * FROM horse_results UNION ALL BY NAME SELECT DISTINCT * FROM runner_loads)
), numbers AS (
    SELECT COLUMNS(lambda c: NOT starts_with(c, 'n_')),
           try_cast(regexp_extract(COLUMNS('^n_.*'),
               '^[\s\p{Z}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?)[\s\p{Z}]*$', 1) AS DOUBLE),
           try_cast(regexp_extract(finish_position, '^\d+') AS INT) AS place,
           replace(codes, '(HT)', '') AS letters
    FROM texts
)
SELECT nullif(meeting_id, '') AS meeting_id, race_id, running_number AS raw_number, load_id,
       place AS finish_position,
       try_cast(regexp_extract(lower(running_number), '^[\s\p{Z}]*([+-]?\d+)e?[\s\p{Z}]*$', 1) AS INT)
           AS running_number,
       ends_with(running_number, 'e') AS is_emergency_runner,
       lower(nullif(COLUMNS('^(name|sex|trainer|jockey|sire|dam)$'), '')),
       nullif(COLUMNS('^(weight|flucs|sire_.*|form_letters|last_race|last_win)$'), ''),
       CASE WHEN n_barrier = floor(n_barrier) THEN try_cast(n_barrier AS INT) END AS barrier,
       CASE WHEN n_age = floor(n_age) THEN try_cast(n_age AS INT) END AS age,
       try_cast(kg.given AS DOUBLE) AS original_weight,
       coalesce(try_cast(kg.claimed AS DOUBLE), original_weight) AS adjusted_weight,
       try_cast(regexp_extract(COLUMNS('^position_(\d+)m$'), '^\d+') AS INT) AS 'pos_\1',
       if(place = 1, 0, n_margin) AS margin, n_sp AS sp, coalesce(n_rating, 0) AS rating, n_best_win AS best_win,
       try_cast(COLUMNS('^money_(.*)')['amount'] AS DOUBLE)
           * CASE COLUMNS('^money_(.*)')['unit'] WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 ELSE 1 END AS '\1',
       COLUMNS('^n_(.*_percent|roi)$') / 100 AS '\1',
       contains(letters, 'T')::INT AS has_t, contains(letters, 'D')::INT AS has_d,
       contains(letters, 'S')::INT AS has_s, contains(letters, 'H')::INT AS has_h,
       contains(letters, 'N')::INT AS has_n, contains(letters, 'B')::INT AS has_b,
       contains(letters, 'O')::INT AS has_o,
       regexp_matches(codes, '(^|[^\pL\pN_])HT($|[^\pL\pN_])')::INT AS has_ht,
       contains(codes, '(G)')::INT AS has_g, contains(codes, 'D/A')::INT AS has_da,
       coalesce(list_sum([score * weight FOR score, weight IN scores]) / list_sum(range(len(scores) + 1)), 0)
           AS last10_wavg_pos,
       coalesce(scores[-1], 0) AS last10_last_pos,
       coalesce(list_min(scores), 0) AS last10_best_pos,
       len([score FOR score IN scores IF score <= 5])::INT AS last10_top5,
       len(regexp_extract_all(split_part(upper(coalesce(last_10, '')), 'X', -1), '[0-9FL]'))::INT
           AS last10_runs_since_spell,
       records.* EXCLUDE (of_race, of_number, of_load)
FROM numbers
JOIN (
    SELECT race_id AS of_race, running_number AS of_number, load_id AS of_load,
           coalesce(try_cast(COLUMNS('^record_(.*)')['s'] AS INT), 0) AS '\1_starts',
           coalesce(try_cast(COLUMNS('^record_(.*)')['a'] AS INT), 0) AS '\1_wins',
           coalesce(try_cast(COLUMNS('^record_(.*)')['b'] AS INT), 0) AS '\1_seconds',
           coalesce(try_cast(COLUMNS('^record_(.*)')['c'] AS INT), 0) AS '\1_thirds'
    FROM (
        SELECT race_id, running_number, load_id,
               regexp_extract(regexp_replace(COLUMNS([
                   'career', 'jh', 'twelve_month', 'season', 'track', 'distance', 'track_dist', 'firm', 'good',
                   'soft', 'heavy', 'wet', 'first_up', 'second_up', 'third_up', 'class', 'group1', 'group2',
                   'group3', 'listed', 'clockwise', 'a_clockwise', 'night', 'synthetic', 'as_fav'
               ]), '[\s\p{Z}]', ' ', 'g'), '^ *(\d+) *: *(\d+) *- *(\d+) *- *(\d+) *$', ['s', 'a', 'b', 'c'])
                   AS 'record_\0'
        FROM numbers
    )
) records ON of_race = race_id AND of_number = numbers.running_number AND of_load IS NOT DISTINCT FROM load_id
