WITH representatives AS (
    SELECT record_id, snapshot_id, url, {'title': title, 'rating': rating, 'genres': genres} AS tracked
    FROM movies
    WHERE url IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY snapshot_id, url)
), compared AS (
    SELECT record_id, tracked, lag(tracked) OVER (PARTITION BY url ORDER BY snapshot_id) AS previous
    FROM representatives
)
SELECT snapshot_id, count(*) AS records, count(*) - count(url) AS no_url, count(url) - count(tracked) AS repeats,
    count(tracked) - count(previous) AS new_urls,
    count(previous) FILTER (previous IS DISTINCT FROM tracked) AS changed_urls,
    count(previous) FILTER (previous IS NOT DISTINCT FROM tracked) AS unchanged_urls
FROM movies LEFT JOIN compared USING (record_id)
GROUP BY snapshot_id
