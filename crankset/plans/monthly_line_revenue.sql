-- Approved revenue per calendar month and product line over the clean tables.
WITH $clean_tables
SELECT date_trunc('month', o.order_date)::DATE AS month, p.product_line,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.quantity * p.list_price) AS DECIMAL(38,2)) AS revenue
FROM items i
JOIN orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE o.order_status = 'Approved'
GROUP BY 1, 2
