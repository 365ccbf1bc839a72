WITH bets AS (
    SELECT day, race_id, avg(if(won, price / winners, 0)) AS payout
    FROM (
        SELECT *, sum(won::INT) OVER field AS winners
        FROM starts
        WHERE day IS NOT NULL
        WINDOW field AS (PARTITION BY race_id, day)
        QUALIFY price = min(price) OVER field AND winners > 0
    )
    GROUP BY day, race_id
)
SELECT day, count(*) AS staked, sum(payout) AS returned, sum(staked) OVER (ORDER BY day)::BIGINT AS staked_to_date,
       sum(returned) OVER (ORDER BY day) AS returned_to_date, returned_to_date / staked_to_date AS return_to_date
FROM bets
GROUP BY day
