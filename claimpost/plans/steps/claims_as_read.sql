SELECT claim_id, claim_number, policy_number, loss_date, insured_name FROM claims
