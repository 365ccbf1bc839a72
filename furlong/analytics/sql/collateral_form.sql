WITH counted AS (
    SELECT race_id, raw_number, horse, day, won FROM starts WHERE day IS NOT NULL AND horse IS NOT NULL
), entrants AS (
    SELECT DISTINCT race_id, day, horse FROM counted
), asked AS (
    SELECT own.horse, own.day, earlier.race_id AS previous_race_id, earlier.day AS previous_day
    FROM (SELECT DISTINCT horse, day FROM counted) own
    LEFT JOIN entrants earlier ON earlier.horse = own.horse AND earlier.day < own.day
    QUALIFY row_number() OVER (PARTITION BY own.horse, own.day ORDER BY earlier.day DESC, earlier.race_id DESC) = 1
), answered AS (
    SELECT asked.*, count(DISTINCT rival.horse) AS rivals, count(DISTINCT since.horse) AS rivals_run,
           count(DISTINCT since.horse) FILTER (since.won) AS rivals_won, count(since.horse) AS rival_starts,
           count(*) FILTER (since.won) AS rival_wins
    FROM asked
    LEFT JOIN entrants rival
        ON rival.race_id = previous_race_id AND rival.day = previous_day AND rival.horse <> asked.horse
    LEFT JOIN counted since ON since.horse = rival.horse AND since.day > previous_day AND since.day < asked.day
    GROUP BY ALL
)
SELECT race_id, raw_number, answered.* FROM counted JOIN answered USING (horse, day)
