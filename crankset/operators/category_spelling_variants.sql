-- Spellings of categorical values that differ only by case or surrounding spaces.
WITH v AS (
    SELECT 'product' AS table_name, 'product_line' AS column_name, product_line AS variant FROM product
    UNION ALL SELECT 'product', 'product_class', product_class FROM product
    UNION ALL SELECT 'product', 'product_size', product_size FROM product
    UNION ALL SELECT 'shopper', 'gender', gender FROM shopper
    UNION ALL SELECT 'shopper', 'job_title', job_title FROM shopper
    UNION ALL SELECT 'shopper', 'industry', industry FROM shopper
    UNION ALL SELECT 'shopper', 'wealth_segment', wealth_segment FROM shopper
    UNION ALL SELECT 'shopper', 'state', state FROM shopper
    UNION ALL SELECT 'shop_order', 'order_status', order_status FROM shop_order
),
counts AS (
    SELECT table_name, column_name, lower(trim(variant)) AS canonical, variant, CAST(count(*) AS BIGINT) AS row_count
    FROM v WHERE variant IS NOT NULL
    GROUP BY table_name, column_name, variant
)
SELECT table_name, column_name, canonical, variant, row_count
FROM counts c
WHERE (SELECT count(*) FROM counts d
       WHERE d.table_name = c.table_name AND d.column_name = c.column_name AND d.canonical = c.canonical) > 1
