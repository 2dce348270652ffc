WITH insured AS (
    SELECT
        claim_id,
        upper(rtrim(policy_number, ' ')) AS policy_number,
        upper(rtrim(vin, ' ')) AS vin
    FROM claims JOIN vehicles USING (claim_id)
),
reasoned AS (
    SELECT
        request_id,
        claim_id,
        letter_type,
        list_filter([
            CASE WHEN claim_id IN (
                SELECT claim_id FROM (FROM claims EXCEPT FROM {{claim_upsert}})
            ) THEN 'outdated' END,
            CASE WHEN claim_id IN (
                SELECT claim_id FROM {{letter_readiness}} WHERE NOT ready
            ) THEN 'gaps' END,
            CASE WHEN number_key IN (
                SELECT claim_number FROM {{shared_claim_numbers}}
            ) THEN 'shared_number' END,
            CASE WHEN claim_id IN (
                SELECT claim_id FROM {{duplicate_claims}}
            ) THEN 'duplicate_claim' END,
            CASE WHEN claim_id IN (
                SELECT claim_id FROM insured JOIN {{coverage_conflicts}} USING (policy_number, vin)
            ) THEN 'coverage_conflict' END,
            CASE WHEN claim_id IN (
                SELECT claim_id
                FROM insured JOIN {{unusual_coverage_amounts}} USING (policy_number, vin)
            ) THEN 'unusual_amount' END,
            CASE WHEN request_id IN (SELECT request_id FROM {{repeat_requests}}) THEN 'repeat' END,
            CASE WHEN request_id IN (
                SELECT request_id FROM {{misdirected_email_check}} WHERE verdict = 'unusual'
            ) THEN 'unusual_address' END
        ], lambda reason: reason IS NOT NULL) AS hold_reasons
    FROM {{routed_requests}}
    WHERE status = 'ok'
)
SELECT
    request_id,
    claim_id,
    letter_type,
    CASE WHEN len(hold_reasons) = 0 THEN 'released' ELSE 'held' END AS decision,
    hold_reasons,
    subject,
    body
FROM reasoned LEFT JOIN {{render_letters}} USING (claim_id, letter_type)
