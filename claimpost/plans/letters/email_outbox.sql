SELECT request_id, recipient, claim_id, letter_type, subject, body
FROM {{routed_requests}} LEFT JOIN {{render_letters}} USING (claim_id, letter_type)
WHERE status = 'ok'
    AND wants_email
    AND contains(recipient, '@')
    AND request_id NOT IN (SELECT request_id FROM queued_emails)
