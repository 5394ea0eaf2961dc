-- Row counts of the raw catalogue layer (every row) and the curated layer (one row per id).
SELECT 'raw' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM product
UNION ALL
SELECT 'curated', CAST(count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM product
