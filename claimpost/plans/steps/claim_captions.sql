SELECT
    claim_id,
    concat(
        'Claim ', claim_number, ', policy ', policy_number, ', loss of ', loss_date,
        ': ', insured_name
    ) AS caption
FROM claims
