-- Kept and removed rows of orders and order lines when orphan orders and the lines
-- they strand are purged.
WITH orders_tagged AS (
    SELECT o.order_id,
           o.customer_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM shopper s WHERE s.customer_id = o.customer_id) AS removed
    FROM shop_order o
),
kept_orders AS (
    SELECT DISTINCT order_id FROM orders_tagged WHERE NOT removed AND order_id IS NOT NULL
),
items_tagged AS (
    SELECT i.order_id NOT IN (SELECT order_id FROM kept_orders) IS NOT FALSE
           OR NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = i.product_id) AS removed
    FROM order_items i
)
SELECT 'shop_order' AS table_name,
       CAST(count(*) FILTER (WHERE NOT removed) AS BIGINT) AS kept_rows,
       CAST(count(*) FILTER (WHERE removed) AS BIGINT) AS removed_rows
FROM orders_tagged
UNION ALL
SELECT 'order_items', CAST(count(*) FILTER (WHERE NOT removed) AS BIGINT),
       CAST(count(*) FILTER (WHERE removed) AS BIGINT)
FROM items_tagged
