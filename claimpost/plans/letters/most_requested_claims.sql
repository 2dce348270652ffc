SELECT c.*, request_count
FROM {{claim_lookup}} c
JOIN (
    SELECT number_key, count(*) AS request_count
    FROM {{routed_requests}}
    WHERE claim_id IS NOT NULL
    GROUP BY number_key
    ORDER BY request_count DESC, number_key
    LIMIT 10
) ON number_key = upper(rtrim(claim_number, ' '))
