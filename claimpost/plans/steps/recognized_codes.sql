SELECT
    policy_number, vin, coverage_type,
    code = 'BI' AS is_bi, code = 'PD' AS is_pd, code = 'COMP' AS is_comp, code = 'COLL' AS is_coll
FROM (SELECT *, upper(rtrim(coverage_type, ' ')) AS code FROM coverages)
