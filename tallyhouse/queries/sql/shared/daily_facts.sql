-- What the daily order job makes of each batch day, joining that day's deliveries only.
SELECT l.* REPLACE (profit::DOUBLE AS profit), timezone('UTC', l.batch_day + TIME '23:59:59') AS _processing_date,
    c.clean_name AS customer_name, c.country, p.category, p.sub_category
FROM daily_lines l
LEFT JOIN daily_customers c USING (customer_id, batch_day)
LEFT JOIN daily_products p USING (product_id, batch_day)
