-- The highest-price and lowest-price survivor rules compared by totals, changed
-- products and the five dearest Road survivors.
WITH hi AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY list_price DESC NULLS LAST, standard_cost DESC NULLS LAST,
                     brand ASC NULLS LAST, product_line ASC NULLS LAST,
                     product_class ASC NULLS LAST, product_size ASC NULLS LAST) AS r
        FROM product) WHERE r = 1
),
lo AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY list_price ASC NULLS LAST, standard_cost ASC NULLS LAST,
                     brand ASC NULLS LAST, product_line ASC NULLS LAST,
                     product_class ASC NULLS LAST, product_size ASC NULLS LAST) AS r
        FROM product) WHERE r = 1
),
changed AS (
    SELECT count(*) AS n FROM hi JOIN lo ON hi.product_id = lo.product_id
    WHERE hi.brand IS DISTINCT FROM lo.brand OR hi.product_line IS DISTINCT FROM lo.product_line
       OR hi.product_class IS DISTINCT FROM lo.product_class OR hi.product_size IS DISTINCT FROM lo.product_size
       OR hi.list_price IS DISTINCT FROM lo.list_price OR hi.standard_cost IS DISTINCT FROM lo.standard_cost
)
SELECT 'highest_price' AS rule, CAST(count(*) AS BIGINT) AS product_count,
       CAST(sum(list_price) AS DECIMAL(38,2)) AS list_price_sum, CAST(0 AS BIGINT) AS changed_products,
       (SELECT coalesce(list(product_id ORDER BY list_price DESC, product_id ASC), [])
        FROM (SELECT product_id, list_price FROM hi WHERE product_line = 'Road'
              ORDER BY list_price DESC, product_id ASC LIMIT 5)) AS top_road_ids
FROM hi
UNION ALL
SELECT 'lowest_price', CAST(count(*) AS BIGINT), CAST(sum(list_price) AS DECIMAL(38,2)),
       CAST((SELECT n FROM changed) AS BIGINT),
       (SELECT coalesce(list(product_id ORDER BY list_price DESC, product_id ASC), [])
        FROM (SELECT product_id, list_price FROM lo WHERE product_line = 'Road'
              ORDER BY list_price DESC, product_id ASC LIMIT 5))
FROM lo
