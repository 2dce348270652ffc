WITH links AS (
    SELECT
        'vehicle_claim' AS relation,
        claim_id::VARCHAR AS missing_key,
        claim_id IN (SELECT claim_id FROM claims) AS is_found
    FROM vehicles
    UNION ALL
    SELECT 'claim_policy', key, key IN (SELECT upper(rtrim(policy_number, ' ')) FROM coverages)
    FROM (SELECT nullif(upper(rtrim(policy_number, ' ')), '') AS key FROM claims)
    UNION ALL
    SELECT 'request_claim', key, key IN (SELECT upper(rtrim(claim_number, ' ')) FROM claims)
    FROM (SELECT nullif(upper(rtrim(claim_number, ' ')), '') AS key FROM letter_requests)
    UNION ALL
    SELECT
        'email_request', request_id::VARCHAR, request_id IN (SELECT request_id FROM letter_requests)
    FROM queued_emails
)
SELECT relation, missing_key, count(*) AS row_count
FROM links
WHERE is_found IS NOT TRUE
GROUP BY ALL
