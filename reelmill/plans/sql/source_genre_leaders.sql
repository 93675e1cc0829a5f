WITH totals AS (
    SELECT coalesce(source, 'unknown') AS source, count(*) AS source_records FROM movies GROUP BY 1
), leaders AS (
    SELECT source, genre, count(*) AS n,
        row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, min([record_id, slot])) AS place
    FROM $genre_mentions
    GROUP BY source, genre
    QUALIFY place <= 15
)
SELECT source, coalesce(place, 0)::INT AS place, genre, coalesce(n, 0) AS occurrences, source_records,
    100 * coalesce(n, 0) / source_records AS percentage
FROM totals LEFT JOIN leaders USING (source)
