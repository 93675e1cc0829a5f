SELECT place::INT AS place, genre, occurrences, percentage FROM $ranked_genres WHERE place <= 15
