-- Order rows whose non-null customer id is missing from the customer master.
SELECT o.*
FROM shop_order o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shopper s WHERE s.customer_id = o.customer_id)
