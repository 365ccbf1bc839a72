WITH blanked AS (
    SELECT nullif(COLUMNS(* EXCLUDE (distance, is_abandoned, place_winners)), ''),
           distance, is_abandoned, place_winners
    FROM (SELECT * FROM races LEFT JOIN race_details USING (race_id))
), prized AS (
    SELECT * EXCLUDE (total_prize, first_prize, second_prize, third_prize),
           try_cast(regexp_extract(regexp_replace(COLUMNS('_prize$'), '[$,]', '', 'g'),
               '^[\s\p{Z}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?)[\s\p{Z}]*$', 1) AS DOUBLE),
           regexp_extract(winning_time, '(\d+):(\d+\.\d+)', ['m', 's']) AS clock,
           regexp_extract(sectional_time, '(\d+):(\d+\.\d+)[\s\p{Z}]+at[\s\p{Z}]+(\d+)m', ['m', 's', 'd']) AS part,
           regexp_replace(lower(coalesce(event_class, '')), '[\s\p{Z}]', ' ', 'g') AS wording
    FROM blanked
), worded AS (
    SELECT *, [coalesce(nullif(upper(replace(regexp_extract(wording, pattern), ' ', '')), ''), 'OPEN')
        FOR pattern IN [
            '[2-5][- &/]*y[- ]*o\+?|(?:2 *& *3|3 *& *4|(?:3,)?4 *& *5)[- ]*y[- ]*o|open',
            'fillies(?: *& *mares)?|mares|colts(?: *,? *horses)? *& *geldings|c,g&e|[ce]&g',
            'weight *for *age|wfa|sw *\+ *p|\bsw\b|set *weights|handicap|highweight|quality|hurdle|steeple'
                || '|special *conditions|trophy *race',
            'group *[123]|lr|listed|class *(?:\d{1,2}|[ab])|(?:bm|rtg)\d{2,3}\+?|benchmark *(?:\d{2,3}|nt)|bmnt'
                || '|0 *- *\d{2,3}|re?st\.? *\d{2,3}|open *trophy *race|maiden|restricted|trophy *race(?:\(\d\))?'
        ]] AS tokens
    FROM prized
)
SELECT race_id, meeting_id, slug, event_number, lower(name) AS name, distance, event_class,
       lower(group_type) AS group_type, lower(track_type) AS track_type,
       try_cast(regexp_extract(COLUMNS('^(start|end)_time$'),
           '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$') AS TIMESTAMPTZ),
       nullif(track_condition_overall, 'N/A') AS track_condition_overall,
       track_condition_rating, is_abandoned, place_winners, total_prize, first_prize, second_prize, third_prize,
       try_cast(clock.m AS DOUBLE) * 60 + try_cast(clock.s AS DOUBLE) AS winning_time,
       try_cast(part.m AS DOUBLE) * 60 + try_cast(part.s AS DOUBLE) AS sectional_time,
       lower(track_rail_info) AS track_rail_info,
       try_cast(part.d AS INT) AS sectional_distance,
       tokens[1] AS age_restriction, tokens[2] AS sex_restriction, tokens[3] AS race_type, tokens[4] AS race_class
FROM worded
