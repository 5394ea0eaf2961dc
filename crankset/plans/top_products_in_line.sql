-- The $top_n dearest products of the '$line' line.
WITH $clean_tables
SELECT product_id, brand, list_price, product_rank FROM (
    SELECT product_id, brand, list_price,
           CAST(row_number() OVER (ORDER BY list_price DESC, product_id ASC) AS INTEGER) AS product_rank
    FROM products WHERE product_line = '$line'
) r
WHERE product_rank <= $top_n
