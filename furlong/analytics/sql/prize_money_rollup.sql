SELECT ['venue', 'state', 'season', 'total'][1 + bit_count(grouping(season, state, venue))] AS level,
       season, state, venue, count(DISTINCT meeting_id) AS meeting_count, count(*) AS race_count,
       count(*) FILTER (is_abandoned) AS abandoned, coalesce(sum(prize), 0) AS prize_money,
       median(prize) AS median_prize
FROM (
    SELECT meeting_id, season, coalesce(state, 'unknown') AS state, coalesce(venue, 'unknown') AS venue,
           is_abandoned, CASE WHEN is_abandoned IS NOT TRUE THEN total_prize END AS prize
    FROM typed_races
    JOIN meeting_days USING (meeting_id)
    WHERE day IS NOT NULL
)
GROUP BY ROLLUP (season, state, venue)
HAVING count(*) > 0
