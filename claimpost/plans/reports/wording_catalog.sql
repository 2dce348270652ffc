SELECT
    state,
    coverage_description,
    count(*) AS row_count,
    count(DISTINCT claim_id) AS claim_count,
    count(*) / sum(count(*)) OVER (PARTITION BY state) AS share,
    rank() OVER (PARTITION BY state ORDER BY count(*) DESC)::INT AS state_rank
FROM {{all_letter_data}}
GROUP BY 1, 2
