WITH claims AS (SELECT * FROM {{claim_upsert}}), coverages AS (SELECT * FROM {{bulk_append}})
SELECT
    claim_id, claim_number, policy_number, insured_name, loss_date,
    coverage_description, denial_reason
FROM {{all_letter_data}}
