SELECT race_id, raw_number, COLUMNS('^last10_') FROM typed_runners WHERE load_id IS NULL
