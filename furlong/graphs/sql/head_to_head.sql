SELECT a.horse AS horse_a, b.horse AS horse_b, count(*) AS races_met,
       count(*) FILTER (a.place < b.place) AS a_ahead, count(*) FILTER (a.place > b.place) AS b_ahead,
       count(*) FILTER (a.place = b.place) AS dead_heats
FROM placings a
JOIN placings b ON a.race_id = b.race_id AND a.horse < b.horse
GROUP BY ALL
HAVING count(*) > 1
