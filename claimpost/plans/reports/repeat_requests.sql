SELECT
    request_id,
    claim_id,
    letter_type,
    lag(request_id) OVER letter AS previous_request_id,
    epoch_us(requested_at) - epoch_us(lag(requested_at) OVER letter) AS gap_micros
FROM {{routed_requests}}
WHERE status = 'ok'
WINDOW letter AS (PARTITION BY claim_id, letter_type ORDER BY requested_at, request_id)
QUALIFY gap_micros <= 600000000
