WITH prizes AS (
    SELECT race_id, try_cast(regexp_extract(regexp_replace(COLUMNS('_prize$'), '[$,]', '', 'g'),
        '^[\s\p{Z}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?)[\s\p{Z}]*$', 1) AS DOUBLE)
    FROM race_details
), shares AS (
    SELECT horse, season,
           list_sum([prize FOR prize, paid IN [first_prize, second_prize, third_prize]
                     IF paid BETWEEN place AND place + tied - 1]) / tied AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY race_id, place) AS tied FROM starts)
    LEFT JOIN prizes USING (race_id)
)
SELECT horse, season, count(*) AS starts, coalesce(sum(share), 0) AS earnings,
       sum(earnings) OVER (PARTITION BY horse ORDER BY season) AS career_earnings
FROM shares
WHERE horse IS NOT NULL AND season IS NOT NULL
GROUP BY horse, season
