WITH exact AS (
    SELECT
        rtrim(policy_number, ' ') AS policy_number,
        rtrim(vin, ' ') AS vin,
        max(limit1) FILTER (code = 'BI') AS bi_per_person,
        max(limit2) FILTER (code = 'BI') AS bi_per_accident,
        max(limit3) FILTER (code = 'PD') AS pd_limit,
        max(deductible) FILTER (code = 'COMP') AS comp_ded,
        max(deductible) FILTER (code = 'COLL') AS coll_ded
    FROM (SELECT *, rtrim(coverage_type, ' ') AS code FROM coverages)
    GROUP BY 1, 2
)
SELECT DISTINCT
    d.claim_id,
    d.vin,
    e.* EXCLUDE (policy_number, vin),
    (e.bi_per_person IS DISTINCT FROM d.bi_per_person)::INT
        + (e.bi_per_accident IS DISTINCT FROM d.bi_per_accident)::INT
        + (e.pd_limit IS DISTINCT FROM d.pd_limit)::INT
        + (e.comp_ded IS DISTINCT FROM d.comp_ded)::INT
        + (e.coll_ded IS DISTINCT FROM d.coll_ded)::INT AS changed_amounts
FROM {{all_letter_data}} d
LEFT JOIN exact e ON e.policy_number = rtrim(d.policy_number, ' ') AND e.vin = rtrim(d.vin, ' ')
WHERE changed_amounts > 0
