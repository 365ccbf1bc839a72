SELECT venue, distance, barrier, count(*) AS starts, count(*) FILTER (won) AS wins,
       sum(fair_share) AS expected_wins, wins / expected_wins AS impact_value
FROM (SELECT *, avg(won::INT) OVER (PARTITION BY race_id) AS fair_share FROM starts)
JOIN races USING (race_id)
WHERE fair_share > 0 AND venue IS NOT NULL AND distance > 0 AND barrier > 0
GROUP BY venue, distance, barrier
