WITH states AS (
    SELECT
        *,
        if(is_deleted, NULL, [claim_number, policy_number, loss_date::VARCHAR, insured_name]) AS now
    FROM (
        SELECT *, false AS is_deleted FROM claims
        UNION ALL BY NAME
        SELECT DISTINCT * FROM claim_changes
    )
),
steps AS (
    SELECT
        *,
        lag(now) OVER (PARTITION BY claim_id ORDER BY changed_at NULLS FIRST, change_id) AS earlier
    FROM states
),
known AS (SELECT * FROM {{routed_requests}} WHERE claim_id IS NOT NULL),
events AS (
    SELECT
        claim_id,
        changed_at AS event_at,
        0 AS kind,
        if(is_deleted, 'deletion', 'change') AS event_type,
        change_id AS source_id,
        NULL AS adjuster_id,
        NULL AS letter_type,
        list_filter(
            ['claim_number', 'policy_number', 'loss_date', 'insured_name'],
            lambda field, place: NOT is_deleted AND now[place] IS DISTINCT FROM earlier[place]
        ) AS changed_fields
    FROM steps
    WHERE change_id IS NOT NULL
    UNION ALL
    SELECT claim_id, requested_at, 1, 'request', request_id, adjuster_id, letter_type, []
    FROM known
    UNION ALL
    SELECT DISTINCT claim_id, queued_at, 2, 'email', request_id, adjuster_id, letter_type, []
    FROM known JOIN queued_emails USING (request_id)
)
SELECT
    claim_id,
    row_number() OVER (PARTITION BY claim_id ORDER BY event_at, kind, source_id) AS event_number,
    * EXCLUDE (claim_id, kind)
FROM events
