WITH profiles AS (
    SELECT url, source, genre_set, list_distinct(actor_set || director_set) AS people FROM $current_movies
), credits AS (
    SELECT url, source, unnest(people) AS person FROM profiles
), candidates AS (
    SELECT a.url, b.url AS similar_url, count(*) AS shared_people
    FROM credits AS a JOIN credits AS b ON a.source = b.source AND a.person = b.person AND a.url != b.url
    GROUP BY 1, 2
    HAVING count(*) >= 2
), scored AS (
    SELECT a.url, similar_url, (shared_people + len(list_intersect(a.genre_set, b.genre_set)))
        / (len(list_distinct(a.people || b.people)) + len(list_distinct(a.genre_set || b.genre_set))) AS similarity
    FROM candidates JOIN profiles AS a USING (url) JOIN profiles AS b ON b.url = similar_url
)
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY similarity DESC, similar_url))::INT AS place,
    similar_url, similarity
FROM scored
QUALIFY place <= 5
