-- The latest version of every file.
SELECT *, strlen(body) AS size_bytes, starts_with(file_name, 'movies_') AND ends_with(file_name, '.json') AS is_snapshot
FROM snapshot_files
QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY modified_at DESC, file_id DESC) = 1
