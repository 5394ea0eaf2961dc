-- Per missing customer: its orders, order rows, order lines and date range.
WITH orphan AS (
    SELECT o.* FROM shop_order o
    WHERE o.customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM shopper s WHERE s.customer_id = o.customer_id)
),
per_customer AS (
    SELECT customer_id,
           CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
           CAST(count(*) AS BIGINT) AS order_rows,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date
    FROM orphan GROUP BY customer_id
),
lines AS (
    SELECT x.customer_id, CAST(count(*) AS BIGINT) AS item_rows
    FROM (SELECT DISTINCT customer_id, order_id FROM orphan) x
    JOIN order_items i ON i.order_id = x.order_id
    GROUP BY x.customer_id
)
SELECT p.customer_id, p.order_count, p.order_rows, coalesce(l.item_rows, 0) AS item_rows,
       p.first_order_date, p.last_order_date
FROM per_customer p LEFT JOIN lines l ON p.customer_id = l.customer_id
