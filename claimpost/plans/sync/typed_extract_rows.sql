-- The fetched rows with normalized numbers and, where the text is a proper date, typed dates.
SELECT
    *,
    upper(rtrim(claim_number, ' ')) AS number_key,
    CASE
        WHEN regexp_full_match(loss_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND loss_date >= '0001'
        THEN try_cast(loss_date AS DATE)
    END AS typed_date,
    loss_date IS NOT NULL AND typed_date IS NULL AS has_bad_date
FROM claim_extracts
