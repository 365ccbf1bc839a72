SELECT *
FROM (SELECT * FROM horse_results UNION ALL BY NAME SELECT * FROM runner_loads)
QUALIFY row_number() OVER (
    PARTITION BY race_id, running_number ORDER BY landed_at DESC NULLS LAST, load_id DESC
) = 1
