SELECT claim_id, vin, state, coverage_description FROM {{all_letter_data}}
