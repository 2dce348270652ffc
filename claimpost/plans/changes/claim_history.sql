WITH turns AS (
    SELECT *
    FROM {{claim_states}}
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY claim_id ORDER BY since)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY claim_id ORDER BY since) AS valid_to FROM turns
)
SELECT
    claim_id,
    row_number() OVER (PARTITION BY claim_id ORDER BY since)::INT AS version,
    changed_at AS valid_from,
    valid_to,
    claim_number, policy_number, loss_date, insured_name
FROM periods
WHERE NOT is_deleted
