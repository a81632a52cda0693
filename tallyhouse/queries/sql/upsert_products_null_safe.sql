SELECT product_id, category, sub_category, clean_name AS product_name, state, unit_price, batch_day FROM products
