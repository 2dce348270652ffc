SELECT
    claim_number, policy_number, insured_name, loss_date, vehicle,
    coverage_description, denial_reason
FROM {{all_letter_data}}
