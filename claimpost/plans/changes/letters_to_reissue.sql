WITH compared AS (
    SELECT
        request_id, claim_id, letter_type, queued_at,
        arg_max_null(details, since) FILTER (since <= queued_at) AS as_queued,
        arg_max_null(details, since) AS as_it_ended
    FROM {{routed_requests}}
    JOIN (SELECT request_id, max(queued_at) AS queued_at FROM queued_emails GROUP BY ALL)
        USING (request_id)
    JOIN {{claim_states}} USING (claim_id)
    WHERE status = 'ok'
    GROUP BY 1, 2, 3, 4
)
SELECT
    request_id, claim_id, letter_type, queued_at,
    CASE
        WHEN as_it_ended IS NULL THEN 'deleted'
        WHEN as_queued IS NULL THEN 'restored'
        ELSE 'changed'
    END AS reason
FROM compared
WHERE as_queued IS DISTINCT FROM as_it_ended
