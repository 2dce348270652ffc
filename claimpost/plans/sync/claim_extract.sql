SELECT claim_number AS number, policy_number, loss_date, insured_name FROM claims
