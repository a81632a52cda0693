SELECT customer_id, phone AS raw_phone, clean_phone AS phone FROM customer_rows
