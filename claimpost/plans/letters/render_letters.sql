WITH templates AS (
    SELECT
        letter_type,
        regexp_extract_all(subject, '\{[a-z_]+\}|\{|[^{]+') AS subject_pieces,
        regexp_extract_all(body, '\{[a-z_]+\}|\{|[^{]+') AS body_pieces,
        regexp_extract_all(vehicle_line, '\{[a-z_]+\}|\{|[^{]+') AS line_pieces
    FROM letter_templates
),
lines AS (
    SELECT
        *,
        array_to_string(list_transform(line_pieces, lambda piece: CASE piece
            WHEN '{vehicle}' THEN vehicle
            WHEN '{bi_per_person}' THEN concat(bi_per_person)
            WHEN '{bi_per_accident}' THEN concat(bi_per_accident)
            WHEN '{pd_limit}' THEN concat(pd_limit)
            WHEN '{comp_ded}' THEN concat(comp_ded)
            WHEN '{coll_ded}' THEN concat(coll_ded)
            WHEN '{coverage_description}' THEN coverage_description
            ELSE piece
        END), '') AS line
    FROM {{all_letter_data}}, templates
),
letters AS (
    SELECT
        claim_id, letter_type, claim_number, subject_pieces, body_pieces,
        MAP {
            '{claim_number}': concat(claim_number),
            '{policy_number}': concat(any_value(policy_number)),
            '{insured_name}': concat(any_value(insured_name)),
            '{loss_date}': concat(any_value(loss_date)),
            '{denial_reason}': any_value(denial_reason),
            '{vehicle_lines}': string_agg(line, chr(10) ORDER BY line)
        } AS inserts
    FROM lines
    GROUP BY 1, 2, 3, 4, 5
)
SELECT
    claim_id,
    letter_type,
    claim_number,
    array_to_string([coalesce(inserts[piece], piece) FOR piece IN subject_pieces], '') AS subject,
    array_to_string([coalesce(inserts[piece], piece) FOR piece IN body_pieces], '') AS body
FROM letters
