SELECT combination, records, first_record_id FROM $ranked_combinations
