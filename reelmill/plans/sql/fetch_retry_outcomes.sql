WITH requests AS (
    SELECT run_id, request_url, list(http_status ORDER BY fetched_at, page_id) AS statuses
    FROM (SELECT DISTINCT page_id, run_id, request_url, fetched_at, http_status FROM detail_pages)
    GROUP BY run_id, request_url
)
SELECT run_id, request_url, len(statuses) AS attempts, statuses[-1] AS last_status,
    CASE WHEN statuses[1] BETWEEN 200 AND 299 THEN 'ok'
        WHEN len(list_filter(statuses, lambda status: status BETWEEN 200 AND 299)) > 0 THEN 'recovered'
        WHEN statuses[-1] NOT IN (500, 502, 503, 504, 522, 524, 408, 429) THEN 'refused'
        WHEN len(statuses) >= 4 THEN 'gave_up'
        ELSE 'retry' END AS outcome
FROM requests
