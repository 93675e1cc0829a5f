SELECT folder, count(*) AS files, count(body) AS fetched, count(*) - count(body) AS failed,
    coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
    coalesce(list(file_name ORDER BY file_name) FILTER (body IS NULL), []) AS failed_names
FROM $latest_files
GROUP BY folder
