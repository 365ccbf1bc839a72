SELECT s.race_id, s.raw_number, s.horse, s.day,
       count(past.day) AS prior_starts,
       count(*) FILTER (past.won) AS prior_wins,
       count(*) FILTER (past.place BETWEEN 1 AND 3) AS prior_top3,
       count(*) FILTER (past.venue = s.venue) AS venue_starts,
       (s.day - max(past.day))::INT AS days_since_run,
       (s.day - max(past.day) FILTER (past.won))::INT AS days_since_win,
       avg(past.place) FILTER (s.day - past.day <= 365) AS mean_place_365
FROM starts s
LEFT JOIN starts past ON past.horse = s.horse AND past.day < s.day
WHERE s.horse IS NOT NULL AND s.day IS NOT NULL
GROUP BY s.race_id, s.raw_number, s.horse, s.day
