-- The cleaned items that a run meets before it has saved its target.
SELECT items.* FROM $cleaned_items AS items LEFT JOIN crawl_runs USING (run_id)
QUALIFY sum(accepted::INT) OVER (PARTITION BY run_id ORDER BY item_id) - accepted::INT < coalesce(target_count, 2000)
