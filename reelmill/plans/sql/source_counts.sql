SELECT coalesce(source, 'unknown') AS source, count(*) AS records FROM movies GROUP BY 1
