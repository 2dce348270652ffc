SELECT claim_id, claim_number, policy_number, loss_date, insured_name
FROM {{claim_states}}
QUALIFY since = max(since) OVER (PARTITION BY claim_id) AND NOT is_deleted
