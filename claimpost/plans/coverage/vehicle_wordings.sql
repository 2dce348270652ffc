-- Each insured vehicle with all three wordings, and the one that its state selects.
SELECT
    *,
    concat(
        'Bodily injury liability of $', bi_per_person,
        ' per person / $', bi_per_accident,
        ' per accident, property damage liability of $', pd_limit,
        ', comprehensive deductible $' || comp_ded,
        ', collision deductible $' || coll_ded
    ) AS in_california,
    concat(
        'Liability coverage of $', bi_per_person,
        '/', bi_per_accident,
        ', property damage $', pd_limit,
        ', collision deductible $' || coll_ded
    ) AS in_texas,
    concat(
        'Coverage limits: BI ', bi_per_person, '/', bi_per_accident, ', PD ', pd_limit
    ) AS elsewhere,
    CASE state WHEN 'CA' THEN in_california WHEN 'TX' THEN in_texas ELSE elsewhere END
        AS coverage_description
FROM {{coverage_pivot}}
