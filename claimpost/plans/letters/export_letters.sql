SELECT
    claim_id,
    letter_type,
    concat_ws(
        '_',
        letter_type,
        nullif(regexp_extract(upper(rtrim(l.claim_number, ' ')), '\A[A-Z0-9-]{1,64}\z'), ''),
        claim_id
    ) || '.txt' AS file_name,
    count(*) AS request_count,
    subject,
    body
FROM {{routed_requests}} JOIN {{render_letters}} l USING (claim_id, letter_type)
GROUP BY ALL
