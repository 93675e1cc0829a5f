WITH entries AS (
    SELECT line_id, listed_at, unnest(regexp_extract(
        trim(line_text, ' ' || chr(9) || chr(13)),
        '(?s)^-[^ \t\r]*(?:[ \t\r]+[^ \t\r]+){3}[ \t\r]+([0-9]{1,18})(?:[ \t\r]+[^ \t\r]+){2}[ \t\r]+(.+)',
        ['bytes', 'path']
    ))
    FROM listing_lines
), stored AS (
    SELECT path, try_cast(bytes AS BIGINT) AS stored_bytes FROM entries
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, line_id DESC) = 1
)
SELECT folder, file_name, size_bytes AS local_bytes, stored_bytes,
    CASE WHEN stored_bytes IS NULL THEN 'missing' WHEN body IS NULL THEN 'unreadable'
        WHEN size_bytes != stored_bytes THEN 'size_differs' ELSE 'ok' END AS verdict
FROM $latest_files LEFT JOIN stored ON path = '/movie_data/' || folder || '/' || file_name
WHERE is_snapshot
