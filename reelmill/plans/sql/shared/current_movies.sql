-- Per url, the record that was crawled last.
SELECT * FROM $typed_movies
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY crawl_time DESC NULLS LAST, record_id DESC) = 1
