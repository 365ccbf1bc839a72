WITH gaps AS (
    SELECT *, day - lag(day) OVER career AS gap, row_number() OVER career AS nth
    FROM starts
    WHERE horse IS NOT NULL AND day IS NOT NULL
    WINDOW career AS (PARTITION BY horse ORDER BY day, race_id, raw_number)
)
SELECT horse, campaign::INT AS campaign, min(day) AS first_day, max(day) AS last_day, count(*) AS starts,
       count(*) FILTER (won) AS wins, first(place ORDER BY nth) AS first_up_place,
       first(gap ORDER BY nth)::INT AS rest_days
FROM (SELECT *, sum((gap IS NULL OR gap >= 84)::INT) OVER (PARTITION BY horse ORDER BY nth) AS campaign FROM gaps)
GROUP BY horse, campaign
