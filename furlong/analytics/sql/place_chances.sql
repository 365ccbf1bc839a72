WITH runners AS (
    SELECT race_id, raw_number, price, place, place_winners, 1 / price / sum(1 / price) OVER race AS share
    FROM starts
    JOIN (SELECT race_id, place_winners FROM races WHERE place_winners BETWEEN 1 AND 3) USING (race_id)
    WINDOW race AS (PARTITION BY race_id)
    QUALIFY count(price) OVER race = count(*) OVER race
), first_two AS (
    SELECT race_id, a.raw_number AS winner, b.raw_number,
           a.share * (b.share / sum(b.share) OVER (PARTITION BY race_id, a.raw_number)) AS chance
    FROM runners a JOIN runners b USING (race_id)
    WHERE a.raw_number <> b.raw_number
), first_three AS (
    SELECT race_id, c.raw_number,
           chance * (c.share / sum(c.share) OVER (PARTITION BY race_id, winner, first_two.raw_number)) AS chance
    FROM first_two JOIN runners c USING (race_id)
    WHERE c.raw_number NOT IN (winner, first_two.raw_number)
)
SELECT race_id, raw_number, price, place_winners, share AS win_chance,
       coalesce(seconds.chance, 0) AS second_chance, coalesce(thirds.chance, 0) AS third_chance,
       list_sum([win_chance, second_chance, third_chance][:place_winners]) AS place_chance,
       coalesce(place BETWEEN 1 AND place_winners, false) AS placed
FROM runners
LEFT JOIN (SELECT race_id, raw_number, sum(chance) AS chance FROM first_two GROUP BY ALL) seconds
    USING (race_id, raw_number)
LEFT JOIN (SELECT race_id, raw_number, sum(chance) AS chance FROM first_three GROUP BY ALL) thirds
    USING (race_id, raw_number)
