WITH parts AS (
    SELECT *, regexp_extract(release_date, '^([0-9]{4})[-年]([0-9]{1,2})[-月]([0-9]{1,2})', ['y', 'm', 'd']) AS given,
        try_cast(crawl_time AS TIMESTAMP) AS moment
    FROM $typed_movies
)
SELECT record_id, rating_value, release_year,
    CASE WHEN given.y != '0000' THEN try_cast(given.y || '-' || given.m || '-' || given.d AS DATE) END AS released_on,
    CASE WHEN regexp_full_match(duration, '[0-9０-９]{1,4}分钟')
        THEN translate(duration, '０１２３４５６７８９分钟', '0123456789')::INT END AS duration_min,
    CASE WHEN year(moment) > 0 AND strftime(moment, '%Y-%m-%d %H:%M:%S') = crawl_time THEN moment END AS crawled_at
FROM parts
