-- The $top_n brands with the highest revenue from Approved orders.
WITH $clean_tables,
revenue AS (
    SELECT p.brand, CAST(sum(i.quantity * p.list_price) AS DECIMAL(38,2)) AS revenue
    FROM items i
    JOIN orders o ON i.order_id = o.order_id
    JOIN products p ON i.product_id = p.product_id
    WHERE o.order_status = 'Approved' AND p.brand IS NOT NULL
    GROUP BY p.brand
)
SELECT brand, revenue, brand_rank FROM (
    SELECT brand, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, brand ASC) AS INTEGER) AS brand_rank
    FROM revenue
) r
WHERE brand_rank <= $top_n
