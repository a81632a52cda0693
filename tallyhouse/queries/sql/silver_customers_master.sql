SELECT customer_id, clean_name AS customer_name, email, clean_phone AS phone, address, segment, country, city,
    timezone('UTC', batch_day + TIME '23:59:59') AS _processing_date
FROM customer_rows
WHERE customer_id IS NOT NULL AND batch_day <= DATE '2024-03-18'
QUALIFY recency = max(recency) OVER (PARTITION BY customer_id)
