-- Each record's rank by rating in every genre that it lists.
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY coalesce(rating_value, 0) DESC, record_id) AS place,
    record_id, title, rating, year, genres, coalesce(rating_value, 0) AS score
FROM (SELECT DISTINCT record_id, genre FROM $genre_mentions) JOIN $typed_movies USING (record_id)
