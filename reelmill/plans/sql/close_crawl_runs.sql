WITH admitted AS $admitted_items, totals AS (
    SELECT run_id, closed_at, coalesce(target_count, 2000) AS target,
        count(*) FILTER (accepted) AS saved, count(*) FILTER (NOT accepted) AS rejected,
        count(DISTINCT if(source = '', 'unknown', source)) FILTER (accepted) AS sources
    FROM crawl_runs LEFT JOIN admitted USING (run_id)
    WHERE closed_at IS NOT NULL
    GROUP BY ALL
), counts AS (
    SELECT run_id, genre, count(*) FILTER (accepted) AS n, min([item_id, slot]) FILTER (accepted) AS first_seen
    FROM (SELECT *, unnest(genres) AS genre, generate_subscripts(genres, 1) AS slot FROM admitted)
    GROUP BY run_id, genre
), met AS (
    SELECT run_id, count(*) AS found, list(genre ORDER BY n DESC, first_seen) FILTER (n > 0) AS ranked
    FROM counts
    GROUP BY run_id
)
SELECT run_id, saved, rejected, if(saved >= target, 'target_reached', 'finished') AS close_reason,
    coalesce(found, 0) AS genres_found, sources, coalesce(ranked[:15], []) AS top_genres,
    CASE WHEN saved > 0 THEN 'movies_' || saved || '_items_' || strftime(closed_at, '%Y%m%d_%H%M%S') || '.json' END
        AS snapshot_name
FROM totals LEFT JOIN met USING (run_id)
