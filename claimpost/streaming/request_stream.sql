SELECT request_id, requested_at, letter_type, claim_id, status, subject, body
FROM {{routed_requests}} LEFT JOIN {{render_letters}} USING (claim_id, letter_type)
