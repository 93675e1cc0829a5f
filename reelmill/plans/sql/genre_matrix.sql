WITH mentions AS $genre_mentions, partners AS (
    SELECT a.genre, histogram(b.genre) AS cells, (SELECT list(DISTINCT genre ORDER BY genre) FROM mentions) AS header
    FROM mentions AS a LEFT JOIN mentions AS b ON a.record_id = b.record_id AND a.slot != b.slot
    GROUP BY a.genre
)
SELECT genre, list_position(header, genre) AS place, [coalesce(cells[other], 0)::BIGINT FOR other IN header] AS counts
FROM partners
