SELECT claim_id, policy_number, vin, is_covered
FROM {{all_letter_data}}
WHERE claim_id IN (SELECT claim_id FROM vehicles)
