SELECT *, if(amount > median_amount, 'high', 'low') AS direction
FROM (
    SELECT
        policy_number, vin, measure_name, state, amount,
        quantile_disc(amount, 0.5) OVER (PARTITION BY state, measure_name) AS median_amount
    FROM {{coverage_pivot}}
    UNPIVOT (
        amount FOR measure_name IN (bi_per_person, bi_per_accident, pd_limit, comp_ded, coll_ded)
    )
    WHERE policy_number IS NOT NULL AND vin IS NOT NULL AND amount > 0
)
WHERE greatest(amount, median_amount) > 50::HUGEINT * least(amount, median_amount)
