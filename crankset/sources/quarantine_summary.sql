-- Malformed catalogue export lines per file and reason.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$$', '') AS body
    FROM product_feed
    WHERE line_no <> 1
),
shaped AS (
    SELECT file_name, line_no, body, regexp_full_match(body, '$line_pattern') AS shape_ok,
           [regexp_extract(body, '$line_pattern', 1), regexp_extract(body, '$line_pattern', 6),
            regexp_extract(body, '$line_pattern', 7)] AS raw_fields
    FROM lines
    WHERE body <> ''
),
fields AS (
    SELECT file_name, line_no, shape_ok,
           list_transform(raw_fields, lambda f: CASE
               WHEN f = '' THEN NULL
               WHEN starts_with(f, '"') THEN replace(f[2:length(f) - 1], '""', '"')
               ELSE f END) AS v
    FROM shaped
),
judged AS (
    SELECT file_name, line_no, CASE
        WHEN NOT shape_ok THEN 'field_count_or_quoting'
        WHEN NOT regexp_full_match(coalesce(v[1], ''), '[0-9]+') OR try_cast(v[1] AS BIGINT) IS NULL
            THEN 'product_id'
        WHEN NOT regexp_full_match(coalesce(v[2], ''), '[0-9]+(\.[0-9]{1,2})?')
             OR try_cast(v[2] AS DECIMAL(12,2)) IS NULL THEN 'list_price'
        WHEN v[3] IS NOT NULL AND v[3] <> ''
             AND (NOT regexp_full_match(v[3], '[0-9]+(\.[0-9]{1,2})?') OR try_cast(v[3] AS DECIMAL(12,2)) IS NULL)
            THEN 'standard_cost'
        END AS reason
    FROM fields
)
SELECT file_name, reason, CAST(count(*) AS BIGINT) AS line_count, min(line_no) AS first_line_no
FROM judged WHERE reason IS NOT NULL
GROUP BY file_name, reason
