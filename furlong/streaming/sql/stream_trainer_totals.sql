SELECT trainer, count(*) AS starts, count(*) FILTER (place = 1) AS wins, count(*) FILTER (place IN (1, 2, 3)) AS top3
FROM (
    SELECT lower(trainer) AS trainer, try_cast(regexp_extract(finish_position, '^\d+') AS INT) AS place
    FROM current_runners
)
WHERE trainer <> ''
GROUP BY trainer
