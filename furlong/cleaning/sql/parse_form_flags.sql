SELECT race_id, raw_number, COLUMNS('^has_') FROM typed_runners WHERE load_id IS NULL
