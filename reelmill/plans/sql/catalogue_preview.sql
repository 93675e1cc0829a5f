SELECT snapshot_id, (row_number() OVER (PARTITION BY snapshot_id ORDER BY record_id))::INT AS place,
    coalesce(title, 'N/A') AS title, coalesce(rating, 'N/A') AS rating
FROM movies
QUALIFY place <= 5
