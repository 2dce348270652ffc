WITH uncovered AS (
    SELECT *
    FROM {{claimed_vins}} ANTI JOIN {{coverage_pivot}} ON policy_number = policy AND vin = full_vin
),
compared AS (
    SELECT
        claim_id,
        full_vin,
        vin AS candidate,
        [i FOR i IN range(1, 18) IF vin[i] <> full_vin[i]] AS positions
    FROM uncovered JOIN {{coverage_pivot}} ON policy_number = policy
    WHERE length(vin) = 17
)
SELECT
    claim_id,
    full_vin AS vin,
    min(candidate) AS suggested_vin,
    arg_min(positions[1], candidate)::INT AS position,
    count(*) AS candidate_count
FROM compared
WHERE len(positions) = 1
GROUP BY 1, 2
