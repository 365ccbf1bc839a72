SELECT race_id, column_name,
       first(value ORDER BY landed_at NULLS FIRST, load_id) AS kept_value,
       last(value ORDER BY landed_at NULLS FIRST, load_id) AS latest_value,
       max(landed_at) AS latest_landed_at
FROM (
    SELECT landed_at, load_id, COLUMNS(* EXCLUDE (landed_at, load_id))::VARCHAR
    FROM (SELECT * FROM races UNION ALL BY NAME SELECT * FROM race_loads WHERE race_id <> '')
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (race_id, landed_at, load_id))))
GROUP BY race_id, column_name
HAVING kept_value IS DISTINCT FROM latest_value
