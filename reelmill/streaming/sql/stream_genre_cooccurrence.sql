WITH listed AS (SELECT url, unnest(genre_set) AS genre FROM $current_movies)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n
FROM listed AS a JOIN listed AS b ON a.url = b.url AND a.genre <= b.genre
GROUP BY 1, 2
