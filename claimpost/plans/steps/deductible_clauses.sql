SELECT
    policy_number,
    vin,
    concat(', comprehensive deductible $' || comp_ded) AS comp_ded_clause,
    concat(', collision deductible $' || coll_ded) AS coll_ded_clause
FROM {{coverage_pivot}}
