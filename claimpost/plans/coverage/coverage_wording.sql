SELECT
    policy_number,
    vin,
    state,
    CASE WHEN state IN ('CA', 'TX') THEN state ELSE 'default' END AS wording,
    coverage_description,
    regexp_replace(coverage_description, '([0-9]+)', '\1.00', 'g') AS decimal_description
FROM {{vehicle_wordings}}
