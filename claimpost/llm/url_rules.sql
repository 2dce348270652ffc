-- Each page's host, path and longest fitting rule. Without a rule, the verdict is the model's.
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
),
urls AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT urls.*, fit.*
FROM urls
LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC
    LIMIT 1
) fit ON true
