SELECT request_id, claim_number, letter_type, claim_id, status FROM {{routed_requests}}
