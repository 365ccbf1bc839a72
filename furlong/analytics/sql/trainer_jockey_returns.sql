SELECT trainer, jockey, count(*) AS starts, count(*) FILTER (won) AS wins, wins / count(*) AS strike_rate,
       (sum(wins) OVER yard - wins) / nullif(sum(count(*)) OVER yard - count(*), 0) AS other_strike_rate,
       count(price) AS priced_starts,
       coalesce(sum(price) FILTER (won), 0) / nullif(count(price), 0) AS return_per_unit
FROM starts
WHERE trainer IS NOT NULL AND jockey IS NOT NULL
GROUP BY trainer, jockey
WINDOW yard AS (PARTITION BY trainer)
