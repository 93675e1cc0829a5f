SELECT snapshot_id, row_number() OVER (PARTITION BY snapshot_id ORDER BY record_id) AS seq,
    * EXCLUDE (record_id, snapshot_id)
FROM movies
