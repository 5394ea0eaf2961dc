-- How many parent rows hold each child row's key, for the three links of the raw tables.
WITH links AS (
    SELECT 'shop_order' AS child_table, 'customer_id' AS child_column, 'shopper' AS parent_table,
           'customer_id' AS parent_column, o.customer_id AS k,
           (SELECT count(*) FROM shopper s WHERE s.customer_id = o.customer_id) AS parents
    FROM shop_order o
    UNION ALL
    SELECT 'order_items', 'order_id', 'shop_order', 'order_id', i.order_id,
           (SELECT count(*) FROM shop_order o WHERE o.order_id = i.order_id)
    FROM order_items i
    UNION ALL
    SELECT 'order_items', 'product_id', 'product', 'product_id', i.product_id,
           (SELECT count(*) FROM product p WHERE p.product_id = i.product_id)
    FROM order_items i
),
counts AS (
    SELECT child_table, child_column, parent_table, parent_column,
           CAST(count(*) FILTER (WHERE k IS NOT NULL AND parents = 1) AS BIGINT) AS matched,
           CAST(count(*) FILTER (WHERE k IS NOT NULL AND parents = 0) AS BIGINT) AS unmatched,
           CAST(count(*) FILTER (WHERE k IS NOT NULL AND parents >= 2) AS BIGINT) AS ambiguous,
           CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS null_keys
    FROM links
    GROUP BY child_table, child_column, parent_table, parent_column
)
SELECT *, unmatched = 0 AND ambiguous = 0 AS passed FROM counts
