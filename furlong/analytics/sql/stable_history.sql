WITH moves AS (
    SELECT *, trainer IS DISTINCT FROM lag(trainer) OVER career AS moved, row_number() OVER career AS nth
    FROM starts
    WHERE horse IS NOT NULL AND trainer IS NOT NULL AND day IS NOT NULL
    WINDOW career AS (PARTITION BY horse ORDER BY day, race_id, raw_number)
)
SELECT horse, period, trainer, lag(trainer) OVER stables AS previous_trainer, min(day) AS valid_from,
       lead(min(day)) OVER stables AS valid_to, count(*) AS starts, count(*) FILTER (won) AS wins
FROM (SELECT *, sum(moved::INT) OVER (PARTITION BY horse ORDER BY nth)::INT AS period FROM moves)
GROUP BY horse, period, trainer
WINDOW stables AS (PARTITION BY horse ORDER BY period)
