-- One row per catalogue id: highest list price, then highest cost (null lowest), then
-- smallest brand, line, class and size by code point, nulls last.
SELECT product_id, brand, product_line, product_class, product_size, list_price, standard_cost
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY list_price DESC NULLS LAST, standard_cost DESC NULLS LAST,
                 brand ASC NULLS LAST, product_line ASC NULLS LAST,
                 product_class ASC NULLS LAST, product_size ASC NULLS LAST
    ) AS survivor_rank
    FROM product
) ranked
WHERE survivor_rank = 1
