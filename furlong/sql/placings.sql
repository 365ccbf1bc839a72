SELECT race_id, horse, min(place) AS place
FROM starts
WHERE horse IS NOT NULL AND place IS NOT NULL
GROUP BY ALL
