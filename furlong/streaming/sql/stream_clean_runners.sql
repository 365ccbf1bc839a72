SELECT race_id, raw_number, load_id, name, trainer, finish_position, running_number, is_emergency_runner,
       adjusted_weight, margin, sp, rating, prize, win_percent, has_t, career_starts, career_wins, last10_wavg_pos
FROM typed_runners t
SEMI JOIN current_runners c
    ON c.race_id = t.race_id AND c.running_number = t.raw_number AND c.load_id IS NOT DISTINCT FROM t.load_id
