SELECT DISTINCT claim_id, claim_number, denial_reason FROM {{all_letter_data}}
