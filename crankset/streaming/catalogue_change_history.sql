-- Successive versions of every product in the typed catalogue lines.
WITH typed AS ($typed),
compared AS (
    SELECT *, row_number() OVER w AS place,
           lag({'a': brand, 'b': product_line, 'c': product_class, 'd': product_size, 'e': list_price, 'f': standard_cost}) OVER w AS earlier
    FROM typed
    WINDOW w AS (PARTITION BY product_id ORDER BY file_name, line_no)
),
begun AS (
    SELECT * FROM compared
    WHERE place = 1 OR brand IS DISTINCT FROM earlier.a OR product_line IS DISTINCT FROM earlier.b
       OR product_class IS DISTINCT FROM earlier.c OR product_size IS DISTINCT FROM earlier.d
       OR list_price IS DISTINCT FROM earlier.e OR standard_cost IS DISTINCT FROM earlier.f
)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, file_name, line_no, brand, product_line,
       product_class, product_size, list_price, standard_cost, lead(line_no) OVER w IS NULL AS is_current
FROM begun
WINDOW w AS (PARTITION BY product_id ORDER BY file_name, line_no)
