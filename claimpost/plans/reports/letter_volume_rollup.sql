SELECT
    (3 - bit_count(grouping(month, letter_type, status)))::INT AS level,
    month,
    letter_type,
    status,
    count(*) AS request_count,
    count(*) FILTER (wants_email) AS email_count,
    count(DISTINCT claim_id) AS claim_count
FROM (SELECT *, date_trunc('month', requested_at)::DATE AS month FROM {{routed_requests}})
GROUP BY ROLLUP (month, letter_type, status)
