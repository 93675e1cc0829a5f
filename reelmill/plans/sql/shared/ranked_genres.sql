-- Each genre's counts and its rank by occurrences, ties by first appearance.
SELECT genre, count(*) AS occurrences, count(DISTINCT record_id) AS records,
    100 * count(*) / (SELECT count(*) FROM movies) AS percentage,
    row_number() OVER (ORDER BY count(*) DESC, min([record_id, slot])) AS place
FROM $genre_mentions
GROUP BY genre
