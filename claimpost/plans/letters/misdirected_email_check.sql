WITH emails AS (
    SELECT
        request_id,
        claim_id,
        upper(rtrim(policy_number, ' ')) AS policy_number,
        upper(rtrim(recipient, ' ')) AS address
    FROM {{routed_requests}} JOIN claims USING (claim_id)
    WHERE status = 'ok' AND wants_email AND contains(recipient, '@')
),
verdicts AS (
    SELECT
        *,
        first_value(address) OVER (PARTITION BY policy_number ORDER BY support DESC, address)
            AS usual_address,
        CASE
            WHEN count(*) OVER (PARTITION BY policy_number) = 1 THEN 'only'
            WHEN support < max(support) OVER (PARTITION BY policy_number) THEN 'unusual'
            WHEN count(*) OVER (PARTITION BY policy_number, support) > 1 THEN 'tied'
            ELSE 'usual'
        END AS verdict
    FROM (
        SELECT policy_number, address, count(DISTINCT claim_id) AS support
        FROM emails
        WHERE policy_number <> ''
        GROUP BY 1, 2
    )
)
SELECT * REPLACE (coalesce(verdict, 'no_policy') AS verdict)
FROM emails LEFT JOIN verdicts USING (policy_number, address)
