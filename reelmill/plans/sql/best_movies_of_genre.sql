SELECT place::INT AS place, record_id, title, year, rating, score
FROM $ranked_records
WHERE genre = '科幻' AND place <= 5
