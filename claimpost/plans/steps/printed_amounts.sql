SELECT
    policy_number,
    vin,
    concat(bi_per_person) AS bi_per_person,
    concat(bi_per_accident) AS bi_per_accident,
    concat(pd_limit) AS pd_limit,
    concat(comp_ded) AS comp_ded,
    concat(coll_ded) AS coll_ded
FROM {{coverage_pivot}}
