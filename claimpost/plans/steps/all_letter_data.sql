SELECT
    r.*,
    concat(model_year, ' ', make, ' ', model) AS vehicle,
    bi_per_person, bi_per_accident, pd_limit, comp_ded, coll_ded, state,
    w.vin IS NOT NULL AS is_covered,
    coalesce(w.coverage_description, 'Coverage limits: BI /, PD ') AS coverage_description,
    'Denial due to policy terms and coverage limitations.' AS denial_reason
FROM {{claims_with_vehicles}} r
LEFT JOIN {{vehicle_wordings}} w
    ON w.policy_number = upper(rtrim(r.policy_number, ' ')) AND w.vin = upper(rtrim(r.vin, ' '))
