SELECT
    upper(rtrim(policy_number, ' ')) AS policy_number,
    upper(rtrim(vin, ' ')) AS vin,
    max(limit1) FILTER (code = 'BI') AS bi_per_person,
    max(limit2) FILTER (code = 'BI') AS bi_per_accident,
    max(limit3) FILTER (code = 'PD') AS pd_limit,
    max(deductible) FILTER (code = 'COMP') AS comp_ded,
    max(deductible) FILTER (code = 'COLL') AS coll_ded,
    max(upper(rtrim(state, ' '))) AS state
FROM (SELECT *, upper(rtrim(coverage_type, ' ')) AS code FROM coverages)
GROUP BY 1, 2
