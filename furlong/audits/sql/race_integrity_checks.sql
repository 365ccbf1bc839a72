WITH flags AS (
    SELECT race_id,
           NOT bool_or(won) OVER (PARTITION BY race_id) AS no_winner,
           place <> rank() OVER (PARTITION BY race_id ORDER BY place NULLS LAST) AS place_gap,
           count(barrier) OVER (PARTITION BY race_id, barrier) > 1 AS shared_barrier,
           count(horse) OVER (PARTITION BY race_id, horse) > 1 AS shared_horse,
           count(running_number) OVER (PARTITION BY race_id, running_number) > 1 AS shared_number,
           race_id IN (SELECT race_id FROM races WHERE is_abandoned) AS abandoned_with_runners
    FROM starts
)
SELECT race_id, issue, count(*) AS offenders
FROM flags UNPIVOT (offends FOR issue IN (COLUMNS(* EXCLUDE (race_id))))
WHERE offends
GROUP BY ALL
UNION ALL
SELECT race_id, 'surface_mismatch', 1
FROM races
WHERE nullif(track_type, '') IS DISTINCT FROM nullif(track_condition_surface, '')
