SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
    count(*) FILTER (http_status BETWEEN 200 AND 299) AS succeeded,
    count(*) FILTER (http_status IS NULL OR http_status IN (500, 502, 503, 504, 522, 524, 408, 429)) AS retryable,
    fetches - succeeded - retryable AS refused
FROM (SELECT DISTINCT page_id, source, fetched_at, http_status FROM detail_pages)
GROUP BY 1, 2
