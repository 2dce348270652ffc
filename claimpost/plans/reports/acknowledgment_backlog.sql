WITH calendar AS (
    SELECT unnest(
        generate_series(min(requested_at::DATE), max(requested_at::DATE), INTERVAL 1 DAY)
    )::DATE AS day
    FROM letter_requests
),
waits AS (
    SELECT loss_date, coalesce(first_acknowledgment_at::DATE, 'infinity'::DATE) AS acknowledged
    FROM claims JOIN {{claim_letter_timeline}} USING (claim_id)
)
SELECT
    day,
    count(loss_date) AS waiting_claims,
    count(*) FILTER (day - loss_date > 15) AS overdue_claims
FROM calendar LEFT JOIN waits ON loss_date <= day AND day < acknowledged
GROUP BY day
