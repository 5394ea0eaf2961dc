-- Nulls in every column of the four raw tables.
SELECT table_name, column_name, null_count, null_count = 0 AS passed
FROM (
    SELECT 'product' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count FROM product
    UNION ALL
    SELECT 'product' AS table_name, 'brand' AS column_name, CAST(count(*) FILTER (WHERE brand IS NULL) AS BIGINT) AS null_count FROM product
    UNION ALL
    SELECT 'product' AS table_name, 'product_line' AS column_name, CAST(count(*) FILTER (WHERE product_line IS NULL) AS BIGINT) AS null_count FROM product
    UNION ALL
    SELECT 'product' AS table_name, 'product_class' AS column_name, CAST(count(*) FILTER (WHERE product_class IS NULL) AS BIGINT) AS null_count FROM product
    UNION ALL
    SELECT 'product' AS table_name, 'product_size' AS column_name, CAST(count(*) FILTER (WHERE product_size IS NULL) AS BIGINT) AS null_count FROM product
    UNION ALL
    SELECT 'product' AS table_name, 'list_price' AS column_name, CAST(count(*) FILTER (WHERE list_price IS NULL) AS BIGINT) AS null_count FROM product
    UNION ALL
    SELECT 'product' AS table_name, 'standard_cost' AS column_name, CAST(count(*) FILTER (WHERE standard_cost IS NULL) AS BIGINT) AS null_count FROM product
    UNION ALL
    SELECT 'shopper' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shopper' AS table_name, 'first_name' AS column_name, CAST(count(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shopper' AS table_name, 'last_name' AS column_name, CAST(count(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shopper' AS table_name, 'gender' AS column_name, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shopper' AS table_name, 'dob' AS column_name, CAST(count(*) FILTER (WHERE dob IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shopper' AS table_name, 'job_title' AS column_name, CAST(count(*) FILTER (WHERE job_title IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shopper' AS table_name, 'industry' AS column_name, CAST(count(*) FILTER (WHERE industry IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shopper' AS table_name, 'wealth_segment' AS column_name, CAST(count(*) FILTER (WHERE wealth_segment IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shopper' AS table_name, 'owns_car' AS column_name, CAST(count(*) FILTER (WHERE owns_car IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shopper' AS table_name, 'tenure' AS column_name, CAST(count(*) FILTER (WHERE tenure IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shopper' AS table_name, 'address' AS column_name, CAST(count(*) FILTER (WHERE address IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shopper' AS table_name, 'postcode' AS column_name, CAST(count(*) FILTER (WHERE postcode IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shopper' AS table_name, 'state' AS column_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shopper' AS table_name, 'valuation' AS column_name, CAST(count(*) FILTER (WHERE valuation IS NULL) AS BIGINT) AS null_count FROM shopper
    UNION ALL
    SELECT 'shop_order' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count FROM shop_order
    UNION ALL
    SELECT 'shop_order' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count FROM shop_order
    UNION ALL
    SELECT 'shop_order' AS table_name, 'order_date' AS column_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_count FROM shop_order
    UNION ALL
    SELECT 'shop_order' AS table_name, 'online_order' AS column_name, CAST(count(*) FILTER (WHERE online_order IS NULL) AS BIGINT) AS null_count FROM shop_order
    UNION ALL
    SELECT 'shop_order' AS table_name, 'order_status' AS column_name, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_count FROM shop_order
    UNION ALL
    SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_count FROM order_items
) counts
