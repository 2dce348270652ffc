-- The job also reports the columns of an empty table, which this statement leaves out.
WITH cells AS (
    SELECT 'claims' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM claims)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vehicles', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'coverages', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM coverages)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT
        *,
        trim(cell, ' ') AS trimmed,
        column_name NOT IN (
            'claim_id', 'loss_date', 'model_year', 'limit1', 'limit2', 'limit3', 'deductible'
        ) AS is_text
    FROM cells
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(is_text, count(*) FILTER (trimmed = ''), NULL) AS blank_count,
    if(is_text, count(*) FILTER (trimmed NOT IN ('', cell)), NULL) AS padded_count,
    if(is_text, max(length(cell))::INT, NULL) AS max_length
FROM typed
GROUP BY table_name, column_name, is_text
