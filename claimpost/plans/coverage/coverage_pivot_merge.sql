WITH merged AS (
    WITH coverages AS (SELECT * FROM {{bulk_append}})
    SELECT * FROM {{coverage_pivot}}
)
SELECT
    merged.*,
    CASE
        WHEN stored.was IS NULL THEN 'inserted'
        WHEN stored.was IS DISTINCT FROM merged THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM merged
LEFT JOIN (SELECT policy_number, vin, p AS was FROM {{coverage_pivot}} p) stored
    ON stored.policy_number IS NOT DISTINCT FROM merged.policy_number
    AND stored.vin IS NOT DISTINCT FROM merged.vin
