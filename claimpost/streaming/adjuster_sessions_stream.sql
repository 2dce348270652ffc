WITH marked AS (
    SELECT
        *,
        requested_at > lag(requested_at) OVER (PARTITION BY adjuster_id ORDER BY requested_at)
            + INTERVAL 30 MINUTES AS after_gap
    FROM (SELECT DISTINCT request_id, adjuster_id, requested_at FROM letter_requests)
    WHERE adjuster_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_gap) OVER (PARTITION BY adjuster_id ORDER BY requested_at) AS gaps
    FROM marked
)
SELECT
    adjuster_id,
    min(requested_at) AS first_at,
    max(requested_at) AS last_at,
    count(*) AS request_count
FROM numbered
GROUP BY adjuster_id, gaps
