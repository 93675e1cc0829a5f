SELECT count(*) AS records, count(rating_value) AS rated,
    count(nullif(rating, '')) - count(rating_value) AS bad_ratings,
    avg(rating_value) AS avg_rating, max(rating_value) AS max_rating, min(rating_value) AS min_rating
FROM $typed_movies
