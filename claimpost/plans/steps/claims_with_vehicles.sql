SELECT * FROM claims LEFT JOIN vehicles USING (claim_id)
