SELECT sire, count(DISTINCT horse) AS progeny, count(*) AS starts, count(*) FILTER (won) AS wins,
       count(*) FILTER (dry) AS dry_starts, count(*) FILTER (dry AND won) AS dry_wins,
       count(*) FILTER (wet) AS wet_starts, count(*) FILTER (wet AND won) AS wet_wins,
       CASE WHEN wet_starts > 0 AND dry_wins > 0 THEN (wet_wins / wet_starts) / (dry_wins / dry_starts) END
           AS wet_index
FROM starts
LEFT JOIN (
    SELECT race_id, lower(track_condition_overall) IN ('firm', 'good') AS dry,
           lower(track_condition_overall) IN ('soft', 'heavy') AS wet
    FROM races
) USING (race_id)
WHERE sire IS NOT NULL
GROUP BY sire
