WITH extended AS (
    WITH coverages AS (SELECT * FROM {{bulk_append}})
    SELECT * FROM {{all_letter_data}}
)
SELECT DISTINCT
    claim_id,
    upper(rtrim(vin, ' ')) AS vin,
    today.coverage_description AS old_description,
    extended.coverage_description AS new_description
FROM {{all_letter_data}} today JOIN extended USING (claim_id, vin)
WHERE old_description <> new_description
