SELECT genre, count(*) FILTER (accepted) AS accepted_records, count(*) FILTER (NOT accepted) AS rejected_records,
    count(DISTINCT run_id) AS runs, min(item_id) AS first_item_id
FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM $cleaned_items)
GROUP BY genre
