SELECT place::INT AS place, combination, records FROM $ranked_combinations WHERE place <= 10
