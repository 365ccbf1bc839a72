SELECT * EXCLUDE (load_id, landed_at) FROM current_runners
