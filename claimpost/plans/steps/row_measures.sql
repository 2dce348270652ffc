SELECT
    upper(rtrim(policy_number, ' ')) AS policy_number,
    upper(rtrim(vin, ' ')) AS vin,
    if(code = 'BI', limit1, NULL) AS bi_per_person,
    if(code = 'BI', limit2, NULL) AS bi_per_accident,
    if(code = 'PD', limit3, NULL) AS pd_limit,
    if(code = 'COMP', deductible, NULL) AS comp_ded,
    if(code = 'COLL', deductible, NULL) AS coll_ded,
    upper(rtrim(state, ' ')) AS state
FROM (SELECT *, upper(rtrim(coverage_type, ' ')) AS code FROM coverages)
