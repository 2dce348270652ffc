SELECT
    later.claim_id,
    min(earlier.claim_id) AS original_claim_id,
    count(DISTINCT earlier.claim_id) AS earlier_matches,
    arg_min(abs(later.loss_date - earlier.loss_date), earlier.claim_id)::INT AS days_apart
FROM {{claimed_vins}} later JOIN {{claimed_vins}} earlier USING (policy, full_vin)
WHERE earlier.claim_id < later.claim_id AND abs(later.loss_date - earlier.loss_date) <= 3
GROUP BY 1
