WITH cells AS (
    SELECT race_id, raw_number, feature, value
    FROM (SELECT * FROM typed_runners WHERE load_id IS NULL)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (
        finish_position, barrier, age, adjusted_weight, sp, rating, pos_400, career_starts, career_wins,
        win_percent, avg_earn, last10_wavg_pos
    ))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pair_rows,
       nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells a
JOIN cells b ON a.race_id = b.race_id AND a.raw_number = b.raw_number AND a.feature < b.feature
GROUP BY ALL
