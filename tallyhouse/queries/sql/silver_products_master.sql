SELECT product_id, coalesce(category, 'NA') AS category, coalesce(sub_category, 'NA') AS sub_category,
    clean_name AS product_name, state, unit_price, timezone('UTC', batch_day + TIME '23:59:59') AS _processing_date
FROM product_rows
WHERE product_id IS NOT NULL AND batch_day <= DATE '2024-03-18'
QUALIFY recency = max(recency) OVER (PARTITION BY product_id, state, if(state IS NULL, batch_day, NULL))
