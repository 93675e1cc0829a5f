SELECT genre, place, record_id, title, score FROM $ranked_records
