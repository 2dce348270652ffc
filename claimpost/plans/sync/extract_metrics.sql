SELECT 'claim_snapshot' AS job, count(*) AS fetched_rows, 4 AS fetched_columns FROM claims
UNION ALL
SELECT 'denial_snapshot', count(*), 6 FROM {{claims_with_vehicles}}
