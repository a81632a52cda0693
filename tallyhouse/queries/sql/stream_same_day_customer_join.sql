SELECT batch_day, row_id, order_id, customer_id, clean_name AS customer_name, country
FROM daily_lines
LEFT JOIN (
    SELECT * FROM customer_rows QUALIFY recency = max(recency) OVER (PARTITION BY customer_id, batch_day)
) USING (customer_id, batch_day)
