WITH asked AS (
    SELECT a.*, r.letter_type, r.requested_at
    FROM {{request_claim_as_of}} a
    JOIN {{routed_requests}} r USING (request_id)
    WHERE existed
),
vehicles_by_request AS (
    SELECT request_id AS claim_id, vehicles.* EXCLUDE (claim_id)
    FROM vehicles JOIN asked USING (claim_id)
),
letters AS (
    WITH claims AS (
        SELECT request_id AS claim_id, claim_number, policy_number, loss_date, insured_name
        FROM asked
    ),
    vehicles AS (FROM vehicles_by_request)
    SELECT claim_id AS request_id, letter_type, subject, body FROM {{render_letters}}
),
dated AS (
    SELECT
        *,
        min({'at': requested_at, 'id': request_id})
            OVER (PARTITION BY claim_id, letter_type, subject, body) AS earliest
    FROM asked JOIN letters USING (request_id, letter_type)
)
SELECT
    request_id,
    claim_id,
    letter_type,
    (dense_rank() OVER (PARTITION BY claim_id, letter_type ORDER BY earliest))::INT AS version,
    earliest['at'] AS first_requested_at,
    subject,
    body
FROM dated
