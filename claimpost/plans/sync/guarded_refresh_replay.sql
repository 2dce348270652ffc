SELECT
    r.run_id,
    r.source_name,
    r.fetched_rows,
    r.outcome,
    arg_max(served.run_id, served.turn) AS serving_run_id,
    coalesce(arg_max(served.fetched_rows, served.turn), 0) AS serving_rows
FROM {{run_outcomes}} r
LEFT JOIN {{run_outcomes}} served
    ON served.source_name = r.source_name AND served.outcome = 'loaded' AND served.turn <= r.turn
GROUP BY 1, 2, 3, 4
