SELECT
    claim_id, claim_number, policy_number, insured_name, loss_date, vehicle,
    bi_per_person, bi_per_accident, pd_limit, comp_ded, coll_ded,
    coverage_description, denial_reason
FROM {{all_letter_data}}
