WITH shares AS (
    SELECT site AS source, month, genre, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY site, month) AS share,
        dense_rank() OVER (PARTITION BY site ORDER BY month) AS step
    FROM (SELECT site, month, unnest(genre_set) AS genre FROM $typed_movies WHERE month IS NOT NULL)
    GROUP BY site, month, genre
), earlier AS (
    SELECT source, genre, step + 1 AS step, share AS earlier_share FROM shares
)
SELECT source, max(month) AS month, sum(n)::BIGINT AS mentions,
    CASE WHEN step > 1 THEN sum(abs(coalesce(share, 0) - coalesce(earlier_share, 0))) / 2 END AS distance,
    CASE WHEN step > 1 THEN count(*) FILTER (earlier_share IS NULL) END AS new_genres
FROM shares FULL JOIN earlier USING (source, step, genre)
GROUP BY source, step
HAVING sum(n) > 0
