SELECT
    policy_number, vin, comp_ded IS NOT NULL AS has_comp_ded, coll_ded IS NOT NULL AS has_coll_ded
FROM {{coverage_pivot}}
