WITH lengths AS (
    SELECT coalesce(source, 'unknown') AS source, len(COLUMNS(* EXCLUDE (record_id, snapshot_id, source))) AS '\0'
    FROM movies
)
SELECT source, field, count(*) FILTER (size IS NULL) AS absent, count(*) FILTER (size = 0) AS blank,
    count(*) FILTER (size > 0) AS filled, count(*) FILTER (size > 0) / count(*) AS filled_share
FROM lengths UNPIVOT INCLUDE NULLS (size FOR field IN (COLUMNS(* EXCLUDE (source))))
GROUP BY source, field
