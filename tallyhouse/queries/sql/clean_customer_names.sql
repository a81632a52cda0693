SELECT customer_id, customer_name AS raw_name, clean_name AS customer_name FROM customer_rows
