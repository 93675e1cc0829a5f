WITH mentions AS $genre_mentions
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n
FROM mentions AS a JOIN mentions AS b ON a.record_id = b.record_id AND a.slot != b.slot
GROUP BY 1, 2
