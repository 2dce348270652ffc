SELECT
    extract_row_id, source_name, run_id,
    claim_number AS number, policy_number, typed_date AS loss_date, insured_name
FROM {{typed_extract_rows}}
JOIN (
    SELECT source_name, arg_max(run_id, turn) AS run_id
    FROM {{run_outcomes}}
    WHERE outcome = 'loaded'
    GROUP BY source_name
) USING (run_id)
