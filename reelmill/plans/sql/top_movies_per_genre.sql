SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY score DESC, record_id))::INT AS place,
    record_id, url, title, score
FROM (SELECT *, unnest(list_distinct(genres)) AS genre, coalesce(rating_value, 0) AS score FROM $current_movies)
QUALIFY place <= 5
