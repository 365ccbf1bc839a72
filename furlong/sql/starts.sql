SELECT race_id, raw_number, meeting_id, name AS horse, trainer, jockey, sire, dam, barrier, rating,
       pos_400, pos_800, running_number, finish_position AS place, coalesce(finish_position = 1, false) AS won,
       CASE WHEN sp > 1 THEN sp END AS price, COLUMNS('^has_'), day, season, venue, state, rail
FROM typed_runners
LEFT JOIN meeting_days USING (meeting_id)
WHERE load_id IS NULL
