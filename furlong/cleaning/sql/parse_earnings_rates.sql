SELECT race_id, raw_number, prize, avg_earn, win_percent, place_percent, tj_win_percent, roi
FROM typed_runners
WHERE load_id IS NULL
