SELECT
    *,
    sum(request_count) OVER (
        PARTITION BY adjuster_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING
    )::BIGINT AS week_count,
    rank() OVER (PARTITION BY day ORDER BY request_count DESC)::INT AS day_rank
FROM (
    SELECT
        adjuster_id,
        requested_at::DATE AS day,
        count(*) AS request_count,
        count(*) FILTER (status <> 'ok') AS rejected_count
    FROM {{routed_requests}}
    WHERE adjuster_id IS NOT NULL
    GROUP BY ALL
)
