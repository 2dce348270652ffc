SELECT
    claim_id,
    count(*) FILTER (letter_type = 'acknowledgment') AS acknowledgment_count,
    count(*) FILTER (letter_type = 'denial') AS denial_count,
    min(requested_at) FILTER (letter_type = 'acknowledgment') AS first_acknowledgment_at,
    min(requested_at) FILTER (letter_type = 'denial') AS first_denial_at,
    (first_acknowledgment_at::DATE - loss_date)::INT AS days_to_acknowledge,
    denial_count > 0 AND (first_acknowledgment_at <= first_denial_at) IS NOT TRUE
        AS denied_unacknowledged
FROM claims LEFT JOIN {{routed_requests}} USING (claim_id)
GROUP BY claim_id, loss_date
