-- Every distinct request with all its columns, its claim and its status.
WITH resolved AS (
    SELECT
        r.* EXCLUDE (letter_type),
        CASE upper(rtrim(r.letter_type, ' '))
            WHEN 'ACKNOWLEDGMENT' THEN 'acknowledgment'
            WHEN 'DENIAL' THEN 'denial'
        END AS letter_type,
        (
            SELECT max(claim_id) FROM claims c
            WHERE upper(rtrim(c.claim_number, ' ')) = r.number_key
        ) AS claim_id,
        coalesce(upper(rtrim(delivery, ' ')) = 'EMAIL', false) AS wants_email
    FROM (
        SELECT DISTINCT *, nullif(upper(rtrim(claim_number, ' ')), '') AS number_key
        FROM letter_requests
    ) r
)
SELECT
    *,
    CASE
        WHEN letter_type IS NULL THEN 'unknown_type'
        WHEN claim_id IS NULL THEN 'unknown_claim'
        ELSE 'ok'
    END AS status
FROM resolved
