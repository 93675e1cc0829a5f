SELECT site AS source, genre, count(*) AS n, count(rating_value) AS rated, avg(rating_value) AS avg_rating,
    min(rating_value) AS min_rating, max(rating_value) AS max_rating, median(rating_value) AS median_rating
FROM (SELECT site, rating_value, unnest(genre_set) AS genre FROM $current_movies)
GROUP BY site, genre
