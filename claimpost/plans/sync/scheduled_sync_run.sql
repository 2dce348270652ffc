SELECT *, fetched_rows AS loaded_rows FROM {{extract_metrics}}
