SELECT
    request_id,
    if(change_id IS NULL, 'expired', 'found') AS outcome,
    c.claim_id,
    change_id,
    if(change_id IS NULL, r.received_at + INTERVAL 24 HOURS, greatest(r.received_at, c.received_at))
        AS closed_at
FROM {{routed_requests}} r
LEFT JOIN claim_changes c
    ON upper(rtrim(c.claim_number, ' ')) = r.number_key
    AND NOT c.is_deleted
    AND c.received_at <= r.received_at + INTERVAL 24 HOURS
WHERE status = 'unknown_claim'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY c.received_at, change_id) = 1
