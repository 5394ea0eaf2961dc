-- Violations of the six primary and foreign keys on the raw tables.
WITH v AS (
    SELECT 'products_pk' AS constraint_name, count(*) - count(DISTINCT product_id) AS violations FROM product
    UNION ALL
    SELECT 'customers_pk', count(*) - count(DISTINCT customer_id) FROM shopper
    UNION ALL
    SELECT 'orders_pk', count(*) - count(DISTINCT order_id) FROM shop_order
    UNION ALL
    SELECT 'orders_customer_fk', count(*) FROM shop_order o
    WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shopper s WHERE s.customer_id = o.customer_id)
    UNION ALL
    SELECT 'items_order_fk', count(*) FROM order_items i
    WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_order o WHERE o.order_id = i.order_id)
    UNION ALL
    SELECT 'items_product_fk', count(*) FROM order_items i
    WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = i.product_id)
)
SELECT constraint_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v
