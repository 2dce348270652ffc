SELECT * FROM {{claim_extract}}
