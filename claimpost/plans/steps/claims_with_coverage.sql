SELECT
    claim_id, policy_number, vin,
    bi_per_person, bi_per_accident, pd_limit, comp_ded, coll_ded, state
FROM {{all_letter_data}}
