WITH lines AS (
    SELECT line_id, file_name, regexp_replace(line_text, '\r\z', '') AS line FROM coverage_feed
),
checked AS (
    SELECT
        line_id,
        file_name,
        string_split(line, '|') AS fields,
        CASE
            WHEN line IS NULL OR len(fields) <> 8 THEN 'bad_field_count'
            WHEN regexp_full_match(fields[4], '[0-9]{0,18}')
                AND regexp_full_match(fields[5], '[0-9]{0,18}')
                AND regexp_full_match(fields[6], '[0-9]{0,18}')
                AND regexp_full_match(fields[7], '[0-9]{0,18}') THEN 'ok'
            ELSE 'bad_amount'
        END AS status,
        CASE WHEN status = 'ok' THEN fields END AS good
    FROM lines
    WHERE line IS DISTINCT FROM
        'policy_number|vin|coverage_type|limit1|limit2|limit3|deductible|state'
)
SELECT
    line_id,
    file_name,
    status,
    nullif(good[1], '') AS policy_number,
    nullif(good[2], '') AS vin,
    nullif(good[3], '') AS coverage_type,
    nullif(good[4], '')::BIGINT AS limit1,
    nullif(good[5], '')::BIGINT AS limit2,
    nullif(good[6], '')::BIGINT AS limit3,
    nullif(good[7], '')::BIGINT AS deductible,
    nullif(good[8], '') AS state
FROM checked
