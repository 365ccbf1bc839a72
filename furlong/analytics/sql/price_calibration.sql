SELECT list_max([low FOR low IN [1, 2, 3, 5, 8, 13, 21, 51, 101] IF low <= price]) AS band_from,
       count(*) AS starts, count(*) FILTER (won) AS wins, sum(1 / price / overround) AS expected_wins,
       avg(overround) AS mean_overround, avg(if(won, price, 0)) AS return_per_unit
FROM (
    SELECT *, sum(1 / price) OVER field AS overround
    FROM starts
    WINDOW field AS (PARTITION BY race_id)
    QUALIFY count(price) OVER field = count(*) OVER field AND sum(won::INT) OVER field = 1
)
GROUP BY 1
