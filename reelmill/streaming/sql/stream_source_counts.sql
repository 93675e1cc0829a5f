SELECT if(source = '', 'unknown', source) AS source,
    count(*) FILTER (items.accepted) AS accepted, count(*) FILTER (NOT items.accepted) AS rejected
FROM $cleaned_items AS items
GROUP BY 1
