WITH credits AS (
    SELECT record_id, name, unnest(actor_set) AS actor FROM $typed_movies WHERE name != ''
)
SELECT a.actor AS actor_a, b.actor AS actor_b, count(DISTINCT a.name) AS films
FROM credits AS a JOIN credits AS b ON a.record_id = b.record_id AND a.actor < b.actor
GROUP BY 1, 2
HAVING films >= 2
