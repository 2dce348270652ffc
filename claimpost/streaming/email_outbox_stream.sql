SELECT * FROM {{email_outbox}}
