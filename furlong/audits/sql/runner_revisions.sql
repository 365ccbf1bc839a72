SELECT load_id, column_name, race_id, running_number, landed_at, row_number() OVER versions::INT AS version,
       lag(new_value) OVER versions AS old_value, new_value
FROM (SELECT * FROM horse_results UNION ALL BY NAME SELECT DISTINCT * FROM runner_loads)
UNPIVOT INCLUDE NULLS (
    new_value FOR column_name IN (COLUMNS(* EXCLUDE (race_id, running_number, landed_at, load_id)))
)
WINDOW versions AS (PARTITION BY race_id, running_number, column_name ORDER BY landed_at NULLS FIRST, load_id)
QUALIFY version > 1 AND old_value IS DISTINCT FROM new_value
