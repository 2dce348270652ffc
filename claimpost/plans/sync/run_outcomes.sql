SELECT
    run_id,
    source_name,
    row_number() OVER (ORDER BY started_at, run_id) AS turn,
    count(extract_row_id) AS fetched_rows,
    CASE
        WHEN NOT fetch_ok THEN 'fetch_failed'
        WHEN count(extract_row_id) = 0 THEN 'empty'
        WHEN bool_or(has_bad_date) THEN 'bad_value'
        ELSE 'loaded'
    END AS outcome
FROM sync_runs LEFT JOIN {{typed_extract_rows}} USING (run_id)
GROUP BY run_id, source_name, started_at, fetch_ok
