-- The four clean tables as common table expressions (no leading WITH), shared by the
-- report checks: products deduplicated with the highest price surviving, customers
-- unchanged, orders with repeats once and orphans removed, items of clean orders and
-- known products.
products AS (
    SELECT product_id, brand, product_line, product_class, product_size, list_price, standard_cost
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY list_price DESC NULLS LAST, standard_cost DESC NULLS LAST,
                     brand ASC NULLS LAST, product_line ASC NULLS LAST,
                     product_class ASC NULLS LAST, product_size ASC NULLS LAST
        ) AS survivor_rank
        FROM product
    ) ranked
    WHERE survivor_rank = 1
),
customers AS (
    SELECT * FROM shopper
),
orders AS (
    SELECT DISTINCT o.*
    FROM shop_order o
    WHERE o.customer_id IN (SELECT customer_id FROM shopper WHERE customer_id IS NOT NULL)
),
items AS (
    SELECT i.*
    FROM order_items i
    WHERE i.order_id IN (SELECT order_id FROM orders WHERE order_id IS NOT NULL)
      AND i.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
)
