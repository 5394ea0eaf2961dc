-- Typed catalogue rows from the well-formed data lines of the CSV exports.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$$', '') AS body
    FROM product_feed
    WHERE line_no <> 1
),
shaped AS (
    SELECT file_name, line_no, body,
           regexp_full_match(body, '$line_pattern') AS shape_ok,
           [regexp_extract(body, '$line_pattern', 1), regexp_extract(body, '$line_pattern', 2),
            regexp_extract(body, '$line_pattern', 3), regexp_extract(body, '$line_pattern', 4),
            regexp_extract(body, '$line_pattern', 5), regexp_extract(body, '$line_pattern', 6),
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
)
SELECT file_name, line_no,
       CAST(v[1] AS BIGINT) AS product_id, v[2] AS brand, v[3] AS product_line, v[4] AS product_class,
       v[5] AS product_size, CAST(v[6] AS DECIMAL(12,2)) AS list_price,
       CAST(CASE WHEN v[7] IS NULL OR v[7] = '' THEN NULL ELSE v[7] END AS DECIMAL(12,2)) AS standard_cost
FROM fields
WHERE shape_ok
  AND regexp_full_match(coalesce(v[1], ''), '[0-9]+') AND try_cast(v[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(coalesce(v[6], ''), '[0-9]+(\.[0-9]{1,2})?')
  AND try_cast(v[6] AS DECIMAL(12,2)) IS NOT NULL
  AND (v[7] IS NULL OR v[7] = ''
       OR (regexp_full_match(v[7], '[0-9]+(\.[0-9]{1,2})?') AND try_cast(v[7] AS DECIMAL(12,2)) IS NOT NULL))
