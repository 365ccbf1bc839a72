SELECT flag, value, count(*) AS starts, count(*) FILTER (won) AS wins, avg(won::INT) AS strike_rate,
       count(price) AS priced_starts,
       coalesce(sum(price) FILTER (won), 0) / nullif(count(price), 0) AS return_per_unit
FROM starts UNPIVOT (value FOR flag IN (COLUMNS('^has_')))
GROUP BY flag, value
