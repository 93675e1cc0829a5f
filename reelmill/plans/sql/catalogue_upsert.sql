WITH contenders AS (
    SELECT *, true AS stored FROM $current_movies
    UNION ALL BY NAME
    SELECT *, false AS stored FROM $cleaned_items WHERE accepted AND url != ''
)
SELECT url,
    CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY url) THEN 'updated' ELSE 'inserted' END
        AS action,
    title, english_title, genres, release_date, year, rating, actors, directors, summary, countries, duration, source,
    crawl_time
FROM contenders
QUALIFY row_number() OVER (PARTITION BY url ORDER BY crawl_time DESC NULLS LAST, stored DESC, item_id DESC) = 1
