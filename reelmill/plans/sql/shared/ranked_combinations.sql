-- Each complete combination of two or more genres and its rank by records.
SELECT combination, count(*) AS records, min(record_id) AS first_record_id,
    row_number() OVER (ORDER BY count(*) DESC, min(record_id)) AS place
FROM (
    SELECT record_id, string_agg(genre, '+' ORDER BY genre) AS combination
    FROM $genre_mentions
    GROUP BY record_id
    HAVING count(*) >= 2
)
GROUP BY combination
