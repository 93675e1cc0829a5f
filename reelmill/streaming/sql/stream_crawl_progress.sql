SELECT run_id, row_number() OVER (PARTITION BY run_id) AS saved, coalesce(target_count, 2000) AS target,
    saved = target AS target_reached
FROM $cleaned_items LEFT JOIN crawl_runs USING (run_id)
WHERE accepted
QUALIFY saved = target OR saved < target AND saved % 10 = 0
