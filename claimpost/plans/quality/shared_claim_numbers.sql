SELECT
    *,
    (SELECT count(*) FROM {{routed_requests}} WHERE number_key = reused.claim_number)
        AS request_count
FROM (
    SELECT
        upper(rtrim(claim_number, ' ')) AS claim_number,
        count(*) AS claim_count,
        min(claim_id) AS first_claim_id,
        max(claim_id) AS last_claim_id,
        count(DISTINCT nullif(upper(rtrim(policy_number, ' ')), '')) AS policy_count
    FROM claims
    GROUP BY 1
) reused
WHERE claim_number <> '' AND claim_count > 1
