WITH dated AS (
    SELECT release_year, genre_set, count(*) OVER (PARTITION BY release_year) AS total
    FROM $current_movies
    WHERE release_year IS NOT NULL
), shares AS (
    SELECT release_year, genre, count(*) AS n, count(*) / total AS share
    FROM (SELECT *, unnest(genre_set) AS genre FROM dated)
    GROUP BY release_year, genre, total
)
SELECT shares.*,
    CASE WHEN shares.release_year - 1 IN (SELECT release_year FROM dated) THEN coalesce(earlier.share, 0) END
        AS previous_share
FROM shares
LEFT JOIN shares AS earlier ON earlier.genre = shares.genre AND earlier.release_year = shares.release_year - 1
