WITH latest AS $current_movies, listed AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS total FROM (SELECT url, unnest(genre_set) AS genre FROM latest)
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS together, count(*) / a.total AS confidence,
    count(*) * (SELECT count(*) FROM latest) / (a.total * b.total) AS lift,
    count(*) / (a.total + b.total - count(*)) AS jaccard
FROM listed AS a JOIN listed AS b ON a.url = b.url AND a.genre != b.genre
GROUP BY a.genre, b.genre, a.total, b.total
HAVING count(*) >= 5
