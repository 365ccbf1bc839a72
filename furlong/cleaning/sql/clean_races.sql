SELECT * FROM typed_races
