WITH rules AS (
    SELECT * EXCLUDE (state), upper(rtrim(state, ' ')) AS rule_state FROM wording_rules
),
clauses AS (
    SELECT
        p.policy_number, p.vin, p.state, p.rule_state, rule_id, lead_text, is_optional,
        CASE measure_name
            WHEN 'bi_per_person' THEN bi_per_person
            WHEN 'bi_per_accident' THEN bi_per_accident
            WHEN 'pd_limit' THEN pd_limit
            WHEN 'comp_ded' THEN comp_ded
            WHEN 'coll_ded' THEN coll_ded
        END AS amount
    FROM (
        SELECT *, CASE WHEN state IN (SELECT rule_state FROM rules) THEN state END AS rule_state
        FROM {{coverage_pivot}}
    ) p
    LEFT JOIN rules r ON r.rule_state IS NOT DISTINCT FROM p.rule_state
)
SELECT
    policy_number,
    vin,
    state,
    rule_state IS NULL AS used_default,
    coalesce(
        string_agg(concat(lead_text, amount), '' ORDER BY rule_id)
            FILTER (amount IS NOT NULL OR NOT is_optional),
        ''
    ) AS coverage_description
FROM clauses
GROUP BY 1, 2, 3, 4
