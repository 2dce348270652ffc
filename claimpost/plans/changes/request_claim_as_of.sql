WITH asked AS (
    SELECT request_id, requested_at, max(claim_id) AS claim_id
    FROM letter_requests r
    JOIN (
        SELECT claim_id, claim_number FROM claims
        UNION
        SELECT claim_id, claim_number FROM claim_changes
    ) c ON upper(rtrim(c.claim_number, ' ')) = nullif(upper(rtrim(r.claim_number, ' ')), '')
    GROUP BY ALL
)
SELECT
    request_id,
    a.claim_id,
    change_id,
    details IS NOT NULL AS existed,
    details[1] AS claim_number,
    details[2] AS policy_number,
    details[3]::DATE AS loss_date,
    details[4] AS insured_name
FROM asked a
LEFT JOIN {{claim_states}} s ON s.claim_id = a.claim_id AND since <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY since DESC) = 1
