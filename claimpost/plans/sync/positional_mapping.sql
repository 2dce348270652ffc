SELECT
    claim_id::VARCHAR AS source_key,
    claim_number AS claim_id,
    policy_number AS policy,
    loss_date::TIMESTAMP AS loss_time,
    insured_name AS insured
FROM claims
