SELECT race_id, raw_number, horse, trainer, jockey, day, venue, distance AS race_distance,
       nullif(lower(track_condition_overall), 'n/a') AS going, race_class,
       try_cast(regexp_extract(regexp_replace(d.total_prize, '[$,]', '', 'g'),
           '^[\s\p{Z}]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?)[\s\p{Z}]*$', 1) AS DOUBLE) AS total_prize,
       place, price, count(*) OVER field::INT AS field_size, rating,
       CASE WHEN rating > 0 THEN rating / avg(rating) FILTER (rating > 0) OVER field END AS rating_edge,
       CASE WHEN price IS NOT NULL THEN rank() OVER (field ORDER BY price NULLS LAST)::INT END AS price_rank,
       1 / price / sum(1 / price) OVER field AS market_probability
FROM starts
LEFT JOIN typed_races USING (race_id)
LEFT JOIN race_details d USING (race_id)
WINDOW field AS (PARTITION BY race_id)
