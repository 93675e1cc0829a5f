SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY file_name) AS entry, file_name, size_bytes, modified_at,
    row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_id DESC) = 1 AS newest
FROM $latest_files
WHERE is_snapshot
