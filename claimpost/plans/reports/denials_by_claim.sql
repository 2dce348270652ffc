SELECT claim_id, loss_date, max(state) AS state, denial_count > 0 AS denied
FROM {{all_letter_data}} JOIN {{claim_letter_timeline}} USING (claim_id)
GROUP BY ALL
