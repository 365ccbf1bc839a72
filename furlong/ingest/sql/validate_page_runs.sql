SELECT race_id, landed_at, results_attempt, overview_attempt, form_attempt, outcome, failed_kind, last_status
FROM page_runs
