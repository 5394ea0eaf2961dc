-- How far the copies of each repeated catalogue id disagree.
SELECT product_id,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM product q WHERE q.product_id = p.product_id)) AS BIGINT)
           AS distinct_rows,
       CAST(count(DISTINCT brand) + max(CASE WHEN brand IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS brand_values,
       CAST(count(DISTINCT list_price) + max(CASE WHEN list_price IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS list_price_values,
       CAST(count(DISTINCT standard_cost) + max(CASE WHEN standard_cost IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS standard_cost_values,
       min(list_price) AS min_list_price,
       max(list_price) AS max_list_price,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM product q WHERE q.product_id = p.product_id)) > 1
           AS conflicting
FROM product p
GROUP BY product_id
HAVING count(*) > 1
