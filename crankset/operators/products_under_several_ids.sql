-- Products whose description stands under at least two different ids.
WITH described AS (
    SELECT
        lower(trim(brand, $blanks)) AS brand,
        lower(trim(product_line, $blanks)) AS product_line,
        lower(trim(product_class, $blanks)) AS product_class,
        lower(trim(product_size, $blanks)) AS product_size,
        list_price,
        product_id
    FROM product
)
SELECT
    brand, product_line, product_class, product_size, list_price,
    list_sort(list(DISTINCT product_id)) AS product_ids,
    count(*) AS row_count
FROM described
WHERE brand <> ''
GROUP BY brand, product_line, product_class, product_size, list_price
HAVING count(DISTINCT product_id) >= 2
