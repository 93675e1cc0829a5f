-- One row per non-null item of a record's genres.
SELECT * FROM (
    SELECT record_id, coalesce(source, 'unknown') AS source, unnest(genres) AS genre,
        generate_subscripts(genres, 1) AS slot
    FROM movies
)
WHERE genre IS NOT NULL
