SELECT * EXCLUDE (meeting_id), median(winning_time / par_time) OVER (PARTITION BY meeting_id) AS track_variant,
       100 * par_time * track_variant / winning_time AS speed_figure
FROM (
    SELECT race_id, meeting_id, venue, distance, lower(track_condition_overall) AS going, winning_time,
           median(winning_time) OVER course AS par_time, count(*) OVER course AS par_races
    FROM typed_races
    JOIN meeting_days USING (meeting_id)
    WHERE venue IS NOT NULL AND going <> 'n/a' AND distance > 0 AND winning_time > 0
    WINDOW course AS (PARTITION BY venue, distance, going)
)
