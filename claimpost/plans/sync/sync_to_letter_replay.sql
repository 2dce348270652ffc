WITH loaded AS (
    SELECT run_id, o.source_name, started_at, turn
    FROM {{run_outcomes}} o JOIN sync_runs USING (run_id)
    WHERE outcome = 'loaded'
),
holdings AS (
    SELECT nullif(upper(rtrim(claim_number, ' ')), '') AS number_key, extract_row_id, loaded.*
    FROM claim_extracts JOIN loaded USING (run_id)
),
sightings AS (
    SELECT
        request_id, letter_type, claim_id, run_id, extract_row_id, turn,
        started_at > requested_at AS is_later,
        letter_type IS NOT NULL AND turn = (
            SELECT max(turn) FROM loaded
            WHERE loaded.source_name = h.source_name AND loaded.started_at <= r.requested_at
        ) AS serves
    FROM {{routed_requests}} r LEFT JOIN holdings h USING (number_key)
),
decided AS MATERIALIZED (
    SELECT
        request_id, letter_type, claim_id,
        CASE
            WHEN letter_type IS NULL THEN 'unknown_type'
            WHEN bool_or(serves) THEN 'served'
            WHEN bool_or(is_later) THEN 'not_yet_synced'
            WHEN count(run_id) > 0 THEN 'dropped'
            ELSE 'never_synced'
        END AS outcome,
        arg_max(run_id, turn) FILTER (serves) AS run_id,
        arg_max(extract_row_id, [turn, extract_row_id]) FILTER (serves) AS extract_row_id
    FROM sightings
    GROUP BY 1, 2, 3
),
stand_in_vehicles AS (
    SELECT extract_row_id AS claim_id, vehicles.* EXCLUDE (claim_id)
    FROM vehicles JOIN (SELECT DISTINCT claim_id, extract_row_id FROM decided) USING (claim_id)
),
letters AS (
    WITH claims AS (
        SELECT
            extract_row_id AS claim_id,
            claim_number, policy_number, typed_date AS loss_date, insured_name
        FROM {{typed_extract_rows}}
    ),
    vehicles AS (FROM stand_in_vehicles)
    SELECT claim_id AS extract_row_id, letter_type, subject, body FROM {{render_letters}}
)
SELECT * FROM decided LEFT JOIN letters USING (extract_row_id, letter_type)
