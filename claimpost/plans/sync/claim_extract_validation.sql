SELECT
    extract_row_id,
    run_id,
    CASE
        WHEN coalesce(number_key, '') = '' THEN 'missing_number'
        WHEN has_bad_date THEN 'bad_date'
        WHEN extract_row_id < max(extract_row_id) FILTER (NOT has_bad_date)
            OVER (PARTITION BY run_id, number_key) THEN 'superseded'
        ELSE 'ok'
    END AS status,
    number_key AS number,
    policy_number,
    typed_date AS loss_date,
    insured_name
FROM {{typed_extract_rows}}
