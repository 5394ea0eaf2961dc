-- Catalogue ids held by two or more rows of the raw import, with their row counts.
SELECT product_id, CAST(count(*) AS BIGINT) AS row_count
FROM product
GROUP BY product_id
HAVING count(*) > 1
