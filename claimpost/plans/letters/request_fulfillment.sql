SELECT
    request_id,
    CASE
        WHEN status <> 'ok' THEN status
        WHEN NOT wants_email THEN 'download'
        WHEN was_queued THEN 'already_queued'
        WHEN contains(recipient, '@') THEN 'queued'
        ELSE 'no_recipient'
    END AS outcome,
    claim_id,
    letter_type,
    if(outcome IN ('download', 'queued'), subject, NULL) AS subject,
    if(outcome IN ('download', 'queued'), body, NULL) AS body
FROM {{routed_requests}}
LEFT JOIN {{render_letters}} USING (claim_id, letter_type)
LEFT JOIN (SELECT DISTINCT request_id, true AS was_queued FROM queued_emails) USING (request_id)
