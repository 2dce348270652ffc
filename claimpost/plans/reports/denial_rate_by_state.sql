SELECT
    state,
    date_trunc('month', loss_date)::DATE AS loss_month,
    count(*) AS claim_count,
    count(*) FILTER (denied) AS denied_count,
    denied_count / claim_count AS denial_rate
FROM {{denials_by_claim}}
GROUP BY 1, 2
