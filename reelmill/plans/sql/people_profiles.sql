WITH latest AS $current_movies, credits AS (
    SELECT 'actor' AS role, unnest(actor_set) AS person, release_year, rating_value, genre_set FROM latest
    UNION ALL SELECT 'director', unnest(director_set), release_year, rating_value, genre_set FROM latest
), main AS (
    SELECT role, person, genre
    FROM (SELECT role, person, unnest(genre_set) AS genre FROM credits)
    GROUP BY role, person, genre
    QUALIFY row_number() OVER (PARTITION BY role, person ORDER BY count(*) DESC, genre) = 1
)
SELECT role, person, count(*) AS n, min(release_year) AS first_year, max(release_year) AS last_year,
    genre AS main_genre, avg(rating_value) AS avg_rating
FROM credits LEFT JOIN main USING (role, person)
GROUP BY role, person, genre
