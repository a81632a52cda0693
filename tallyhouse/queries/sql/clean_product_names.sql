SELECT product_id, state, product_name AS raw_name, clean_name AS product_name FROM product_rows
