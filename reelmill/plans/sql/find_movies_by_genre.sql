SELECT record_id, place, title, rating, year, genres, score FROM $ranked_records WHERE genre = '科幻'
