SELECT *, NULL::VARCHAR AS note FROM {{positional_mapping}}
