SELECT race_id, raw_number, finish_position, running_number, is_emergency_runner, barrier, age, original_weight,
       adjusted_weight, pos_400, pos_800, margin, sp, rating, best_win
FROM typed_runners
WHERE load_id IS NULL
