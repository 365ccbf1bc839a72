SELECT race_id, raw_number, COLUMNS('_(starts|wins|seconds|thirds)$')
FROM (SELECT * EXCLUDE (sire_starts) FROM typed_runners WHERE load_id IS NULL)
