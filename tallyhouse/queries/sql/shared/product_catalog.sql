-- The row of every product's least state.
SELECT *
FROM products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY state IS NULL, state) = 1
