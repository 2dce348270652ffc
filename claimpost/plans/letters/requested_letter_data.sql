SELECT
    request_id, letter_type, claim_id, d.claim_number, policy_number, insured_name, loss_date,
    vehicle, bi_per_person, bi_per_accident, pd_limit, comp_ded, coll_ded
FROM {{routed_requests}} JOIN {{all_letter_data}} d USING (claim_id)
WHERE letter_type = 'acknowledgment'
UNION ALL BY NAME
SELECT
    request_id, letter_type, claim_id, d.claim_number, policy_number, insured_name, loss_date,
    vehicle, coverage_description, denial_reason
FROM {{routed_requests}} JOIN {{all_letter_data}} d USING (claim_id)
WHERE letter_type = 'denial'
