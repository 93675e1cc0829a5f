WITH latest AS $current_movies, by_country AS (
    SELECT unnest(country_set) AS country, genre_set, rating_value FROM latest
), members AS (
    SELECT 'cell' AS level, country, unnest(genre_set) AS genre, rating_value FROM by_country
    UNION ALL SELECT 'country', country, '', rating_value FROM by_country
    UNION ALL SELECT 'genre', '', unnest(genre_set), rating_value FROM latest
)
SELECT level, country, genre, count(*) AS n, avg(rating_value) AS avg_rating FROM members GROUP BY ALL
UNION ALL SELECT 'all', '', '', count(*), avg(rating_value) FROM latest
