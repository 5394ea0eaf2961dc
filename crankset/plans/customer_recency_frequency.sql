-- Per customer with Approved orders that have lines: latest such order, days from it to the
-- latest clean order, order count and revenue.
WITH $clean_tables,
latest AS (SELECT max(order_date) AS m FROM orders),
per_customer AS (
    SELECT o.customer_id, max(o.order_date) AS last_order_date,
           CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count,
           CAST(sum(i.quantity * p.list_price) AS DECIMAL(38,2)) AS revenue
    FROM orders o
    JOIN items i ON i.order_id = o.order_id
    JOIN products p ON p.product_id = i.product_id
    WHERE o.order_status = 'Approved'
    GROUP BY o.customer_id
)
SELECT c.customer_id, c.last_order_date, CAST(date_diff('day', c.last_order_date, l.m) AS INTEGER) AS recency_days,
       c.order_count, c.revenue
FROM per_customer c, latest l
