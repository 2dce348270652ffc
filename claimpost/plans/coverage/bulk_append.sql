SELECT * FROM coverages
UNION ALL
SELECT * EXCLUDE (line_id, file_name, status) FROM {{coverage_feed_ingest}} WHERE status = 'ok'
