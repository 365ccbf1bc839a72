SELECT race_id, count(*) AS runners, count(*) - count(sire_all) AS legacy_runners,
       count(*) FILTER (sire_all IS NULL AND regexp_matches(wet, '%')) AS wet_records_lost,
       (
           SELECT max(landed_at)
           FROM page_runs p
           WHERE p.race_id = h.race_id AND results_attempt + overview_attempt + form_attempt IS NOT NULL
       ) AS pages_landed_at
FROM horse_results h
GROUP BY race_id
HAVING legacy_runners > 0
