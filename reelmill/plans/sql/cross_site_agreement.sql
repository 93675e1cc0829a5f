WITH listed AS (
    SELECT * FROM $current_movies
    WHERE name != ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY name, release_year, source)
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS films,
    avg(len(list_intersect(a.genre_set, b.genre_set)) / len(list_distinct(a.genre_set || b.genre_set)))
        FILTER (len(a.genre_set) > 0 AND len(b.genre_set) > 0) AS genre_overlap,
    avg(abs(a.rating_value - b.rating_value)) AS rating_gap
FROM listed AS a JOIN listed AS b ON a.name = b.name AND a.release_year = b.release_year AND a.source < b.source
GROUP BY 1, 2
