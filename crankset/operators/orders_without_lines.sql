-- Distinct order ids of the raw headers that no order line refers to.
SELECT DISTINCT o.order_id, o.customer_id, o.order_date
FROM shop_order o
WHERE o.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
