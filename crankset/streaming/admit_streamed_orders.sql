-- Every order that arrived or that a line names, and whether its customer and header are known.
WITH headers AS (SELECT DISTINCT order_id, customer_id FROM shop_order),
lines AS (SELECT order_id, count(*) AS item_rows FROM order_items GROUP BY order_id)
SELECT
    coalesce(h.order_id, l.order_id) AS order_id,
    CASE
        WHEN h.order_id IS NULL THEN 'order missing'
        WHEN h.customer_id IN (SELECT customer_id FROM shopper) THEN 'admitted'
        ELSE 'customer missing'
    END AS status,
    h.customer_id,
    CAST(coalesce(l.item_rows, 0) AS BIGINT) AS item_rows
FROM headers h
FULL JOIN lines l ON h.order_id = l.order_id
