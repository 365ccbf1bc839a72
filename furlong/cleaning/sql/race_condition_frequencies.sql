SELECT field, value, count(*) AS race_count,
       row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value)::INT AS position
FROM typed_races
UNPIVOT (value FOR field IN (age_restriction, sex_restriction, race_type, race_class))
GROUP BY field, value
