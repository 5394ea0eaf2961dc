-- The share of customers who have ordered again within so many days of their first order.
WITH $clean_tables,
firsts AS (SELECT customer_id, min(order_date) AS first_day FROM orders GROUP BY customer_id),
nexts AS (
    SELECT f.customer_id, f.first_day, min(o.order_date) AS next_day
    FROM firsts f LEFT JOIN orders o ON o.customer_id = f.customer_id AND o.order_date > f.first_day
    GROUP BY f.customer_id, f.first_day
),
waits AS (
    SELECT coalesce(next_day, (SELECT max(order_date) FROM orders)) - first_day AS days, next_day IS NOT NULL AS again FROM nexts
),
steps AS (SELECT days, count(*) AS reordered FROM waits WHERE again GROUP BY days),
risks AS (SELECT s.days, s.reordered, (SELECT count(*) FROM waits w WHERE w.days >= s.days) AS customers_waiting FROM steps s)
SELECT
    CAST(days AS INTEGER) AS days, customers_waiting, reordered,
    1 - product(1 - reordered / customers_waiting) OVER (ORDER BY days) AS share_reordered
FROM risks
