-- Each claim that has a policy, with each of its whole VINs; both normalized.
SELECT DISTINCT
    claim_id,
    loss_date,
    upper(rtrim(policy_number, ' ')) AS policy,
    upper(rtrim(vin, ' ')) AS full_vin
FROM claims JOIN vehicles USING (claim_id)
WHERE policy <> '' AND length(full_vin) = 17
