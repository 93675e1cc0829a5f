WITH parsed AS (SELECT *, try_cast(crawl_time AS TIMESTAMP) AS moment FROM movies WHERE url IS NOT NULL),
sightings AS (
    SELECT url, moment, row_number() OVER in_turn > 1 AND (
            title IS DISTINCT FROM lag(title) OVER in_turn OR rating IS DISTINCT FROM lag(rating) OVER in_turn
            OR genres IS DISTINCT FROM lag(genres) OVER in_turn
        ) AS changed
    FROM parsed WHERE year(moment) > 0 AND strftime(moment, '%Y-%m-%d %H:%M:%S') = crawl_time
    WINDOW in_turn AS (PARTITION BY url ORDER BY moment, record_id)
),
urls AS (
    SELECT url, max(moment) AS last_crawled, count(*) FILTER (changed) AS changes,
        date_diff('second', last_crawled, TIMESTAMP '2026-01-01')
            - (date_diff('second', min(moment), last_crawled) + 30 * 86400) // (changes + 1) AS overdue_seconds
    FROM (SELECT DISTINCT url FROM parsed) LEFT JOIN sightings USING (url) GROUP BY url
)
SELECT *, CASE WHEN coalesce(overdue_seconds, 0) >= 0
    THEN (row_number() OVER (ORDER BY overdue_seconds DESC NULLS FIRST, url) - 1) // 2000 + 1 END AS run_no
FROM urls
