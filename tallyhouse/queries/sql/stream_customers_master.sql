SELECT customer_id, clean_name AS customer_name, email, clean_phone AS phone, address, segment, country, city,
    _processing_date
FROM customers
