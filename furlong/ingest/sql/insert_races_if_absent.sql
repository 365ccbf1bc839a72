SELECT * EXCLUDE (load_id, landed_at)
FROM (SELECT * FROM races UNION ALL BY NAME SELECT * FROM race_loads WHERE race_id <> '')
QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY landed_at NULLS FIRST, load_id) = 1
