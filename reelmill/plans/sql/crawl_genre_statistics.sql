WITH admitted AS $admitted_items
SELECT run_id, genre, count(*) FILTER (accepted) AS records
FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM admitted)
WHERE run_id IN (SELECT run_id FROM admitted WHERE accepted)
GROUP BY run_id, genre
