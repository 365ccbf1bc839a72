SELECT race_id, raw_number, trainer, day,
       count(*) OVER last_30 AS starts_30, count(*) FILTER (won) OVER last_30 AS wins_30,
       count(*) OVER last_365 AS starts_365, count(*) FILTER (won) OVER last_365 AS wins_365,
       wins_365 / nullif(starts_365, 0) AS strike_rate_365,
       first(wins_before) OVER (PARTITION BY trainer, day ORDER BY race_id, raw_number) AS wins_last_100
FROM (
    SELECT *, count(*) FILTER (won) OVER (
        PARTITION BY trainer ORDER BY day, race_id, raw_number ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING
    ) AS wins_before
    FROM starts
    WHERE trainer IS NOT NULL AND day IS NOT NULL
)
WINDOW last_30 AS (PARTITION BY trainer ORDER BY day RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING),
       last_365 AS (PARTITION BY trainer ORDER BY day RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING)
