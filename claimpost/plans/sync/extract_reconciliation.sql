WITH compared AS (
    SELECT
        extract_row_id,
        source_name,
        c.claim_id,
        list_filter(
            [
                CASE WHEN upper(rtrim(s.policy_number, ' '))
                    IS DISTINCT FROM upper(rtrim(c.policy_number, ' ')) THEN 'policy_number' END,
                CASE WHEN s.loss_date IS DISTINCT FROM c.loss_date THEN 'loss_date' END,
                CASE WHEN s.insured_name IS DISTINCT FROM c.insured_name THEN 'insured_name' END
            ],
            lambda field: field IS NOT NULL AND c.claim_id IS NOT NULL
        ) AS differing
    FROM {{served_rows}} s
    LEFT JOIN claims c
        ON upper(rtrim(c.claim_number, ' ')) = nullif(upper(rtrim(s.number, ' ')), '')
    QUALIFY row_number() OVER (PARTITION BY extract_row_id ORDER BY c.claim_id DESC) = 1
)
SELECT
    extract_row_id,
    source_name,
    claim_id,
    CASE
        WHEN claim_id IS NULL THEN 'unknown_claim'
        WHEN len(differing) = 0 THEN 'same'
        ELSE 'different'
    END AS status,
    differing
FROM compared
