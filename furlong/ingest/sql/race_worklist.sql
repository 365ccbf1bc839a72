SELECT * FROM listed_races
