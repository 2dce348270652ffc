SELECT * FROM {{claim_upsert}}
