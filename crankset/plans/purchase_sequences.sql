-- Product lines that enough buyers bought one after another, each on a later day.
WITH RECURSIVE $clean_tables,
bought AS (
    SELECT DISTINCT o.customer_id, o.order_date, p.product_line
    FROM items i JOIN orders o ON o.order_id = i.order_id JOIN products p ON p.product_id = i.product_id
    WHERE p.product_line IS NOT NULL
),
buyers AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
-- A customer follows a sequence if they can follow it as early as possible.
followed AS (
    SELECT customer_id, [product_line] AS sequence, min(order_date) AS day FROM bought GROUP BY customer_id, product_line
    UNION ALL
    SELECT customer_id, sequence, day FROM (
        SELECT *, count(*) OVER (PARTITION BY sequence) AS followers FROM (
            SELECT f.customer_id, list_append(f.sequence, b.product_line) AS sequence, min(b.order_date) AS day
            FROM followed f JOIN bought b ON b.customer_id = f.customer_id AND b.order_date > f.day
            GROUP BY f.customer_id, f.sequence, b.product_line
        )
    ) WHERE followers >= $min_share * (SELECT n FROM buyers) - 1e-6
)
SELECT sequence, count(*) AS customer_count, count(*) / (SELECT n FROM buyers) AS share
FROM followed
WHERE len(sequence) >= 2
GROUP BY sequence
