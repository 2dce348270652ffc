SELECT
    policy_number,
    vin,
    list_filter(
        [
            CASE WHEN count(DISTINCT bi_per_person) > 1 THEN 'bi_per_person' END,
            CASE WHEN count(DISTINCT bi_per_accident) > 1 THEN 'bi_per_accident' END,
            CASE WHEN count(DISTINCT pd_limit) > 1 THEN 'pd_limit' END,
            CASE WHEN count(DISTINCT comp_ded) > 1 THEN 'comp_ded' END,
            CASE WHEN count(DISTINCT coll_ded) > 1 THEN 'coll_ded' END,
            CASE WHEN count(DISTINCT state) > 1 THEN 'state' END
        ],
        lambda field: field IS NOT NULL
    ) AS conflicting_fields,
    list_sort(list_distinct(list(state))) AS states,
    count(bi_per_person) > 0
        AND count(bi_per_accident) > 0
        AND count(*) FILTER (holds_both_maxima) = 0 AS mixed_bi
FROM (
    SELECT
        *,
        bi_per_person = max(bi_per_person) OVER vehicle
            AND bi_per_accident = max(bi_per_accident) OVER vehicle AS holds_both_maxima
    FROM {{row_measures}}
    WHERE policy_number IS NOT NULL AND vin IS NOT NULL
    WINDOW vehicle AS (PARTITION BY policy_number, vin)
)
GROUP BY 1, 2
HAVING len(conflicting_fields) > 0
