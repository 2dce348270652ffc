SELECT
    date_trunc('hour', requested_at) AS hour_start,
    letter_type,
    count(*) AS request_count,
    count(*) FILTER (status <> 'ok') AS rejected_count,
    count(*) FILTER (received_at > requested_at + INTERVAL 1 HOUR) AS late_count
FROM {{routed_requests}}
GROUP BY 1, 2
