SELECT genre, occurrences, records, percentage, place FROM $ranked_genres
