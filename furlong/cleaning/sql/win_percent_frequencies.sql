SELECT row_number() OVER (ORDER BY count(*) DESC, win_percent)::INT AS position, win_percent, count(*) AS runner_count
FROM typed_runners
WHERE load_id IS NULL AND win_percent IS NOT NULL
GROUP BY win_percent
