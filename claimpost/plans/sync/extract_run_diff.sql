WITH pairs AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY source_name ORDER BY turn) AS previous_run_id
    FROM {{run_outcomes}}
    WHERE outcome = 'loaded'
    QUALIFY previous_run_id IS NOT NULL
),
listed AS (
    SELECT
        run_id AS listed_in,
        number_key AS number,
        [policy_number, loss_date, insured_name] AS details
    FROM {{typed_extract_rows}}
    WHERE number_key <> ''
    QUALIFY extract_row_id = max(extract_row_id) OVER (PARTITION BY run_id, number_key)
)
SELECT
    run_id,
    number,
    previous_run_id,
    CASE
        WHEN earlier.details IS NULL THEN 'added'
        WHEN later.details IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change
FROM (SELECT * FROM pairs JOIN listed ON listed_in = run_id) later
FULL JOIN (SELECT * FROM pairs JOIN listed ON listed_in = previous_run_id) earlier
    USING (run_id, previous_run_id, number)
WHERE earlier.details IS DISTINCT FROM later.details
