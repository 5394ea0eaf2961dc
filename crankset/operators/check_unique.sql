-- Whether each raw table's key identifies its rows.
WITH per_key AS (
    SELECT 'product' AS table_name, 'product_id' AS key_columns, count(*) AS n FROM product GROUP BY product_id
    UNION ALL
    SELECT 'shopper', 'customer_id', count(*) FROM shopper GROUP BY customer_id
    UNION ALL
    SELECT 'shop_order', 'order_id', count(*) FROM shop_order GROUP BY order_id
    UNION ALL
    SELECT 'order_items', 'order_id,product_id', count(*) FROM order_items GROUP BY order_id, product_id
),
totals AS (
    SELECT table_name, key_columns,
           CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS key_count
    FROM per_key GROUP BY table_name, key_columns
)
SELECT table_name, key_columns, row_count, key_count,
       row_count - key_count AS surplus_rows, row_count = key_count AS passed
FROM totals
