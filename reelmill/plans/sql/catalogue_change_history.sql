WITH flagged AS (
    SELECT *, (title, rating, genres) IS DISTINCT FROM
        lag((title, rating, genres)) OVER (PARTITION BY url ORDER BY crawl_time, record_id) AS starts
    FROM movies
    WHERE url IS NOT NULL AND crawl_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY url ORDER BY crawl_time, record_id) AS version FROM flagged
)
SELECT url, version, title, rating, genres, min(crawl_time) AS valid_from,
    lead(min(crawl_time)) OVER (PARTITION BY url ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY url, version, title, rating, genres
