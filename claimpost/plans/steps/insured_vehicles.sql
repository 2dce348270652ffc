SELECT policy_number, vin, count(*) AS row_count FROM {{row_measures}} GROUP BY ALL
