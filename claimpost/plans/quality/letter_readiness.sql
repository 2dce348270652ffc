SELECT
    claim_id,
    loss_date IS NULL
        OR trim(concat(claim_number), ' ') = ''
        OR trim(concat(policy_number), ' ') = ''
        OR trim(concat(insured_name), ' ') = '' AS missing_details,
    count(has_vehicles) AS vehicle_rows,
    count(has_vehicles) FILTER (NOT is_covered) AS uncovered_rows,
    count(*) FILTER (
        is_covered AND (bi_per_person IS NULL OR bi_per_accident IS NULL OR pd_limit IS NULL)
    ) AS missing_limit_rows,
    count(*) FILTER (is_covered AND state IS NULL) AS stateless_rows,
    NOT missing_details
        AND vehicle_rows > 0
        AND uncovered_rows + missing_limit_rows + stateless_rows = 0 AS ready
FROM {{all_letter_data}}
LEFT JOIN (SELECT DISTINCT claim_id, true AS has_vehicles FROM vehicles) USING (claim_id)
GROUP BY 1, 2
