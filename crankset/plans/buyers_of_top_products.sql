-- '$industry' customers by the number of distinct top-$top_n '$line' products they
-- bought, kept when that number $count_test.
WITH $clean_tables,
top AS (
    SELECT product_id FROM products WHERE product_line = '$line'
    ORDER BY list_price DESC, product_id ASC LIMIT $top_n
)
SELECT customer_id, product_count FROM (
    SELECT o.customer_id, CAST(count(DISTINCT i.product_id) AS BIGINT) AS product_count
    FROM items i
    JOIN top t ON i.product_id = t.product_id
    JOIN orders o ON i.order_id = o.order_id
    JOIN customers c ON o.customer_id = c.customer_id
    WHERE c.industry = '$industry'
    GROUP BY o.customer_id
) b
WHERE product_count $count_test
