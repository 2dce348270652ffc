SELECT * FROM {{claim_extract}} ORDER BY ALL NULLS LAST LIMIT 100
