SELECT
    claim_number, policy_number, insured_name, loss_date, vehicle,
    bi_per_person, bi_per_accident, pd_limit, comp_ded, coll_ded
FROM {{all_letter_data}}
