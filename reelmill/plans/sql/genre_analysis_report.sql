WITH ranked AS $ranked_genres
SELECT 'genre_stats' AS section, place, genre AS name, occurrences AS n, percentage AS value FROM ranked
UNION ALL SELECT 'movies_count', 1, NULL, count(*), NULL FROM movies
UNION ALL SELECT 'genres_found', 1, NULL, count(*), NULL FROM ranked
UNION ALL SELECT 'genre_combinations', place, combination, records, NULL FROM $ranked_combinations WHERE place <= 20
UNION ALL SELECT 'top_movies', place, title, NULL, score FROM $ranked_records WHERE genre = '科幻' AND place <= 5
