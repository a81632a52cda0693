-- Each batch day's row of the customers delivered on it.
SELECT *
FROM customer_rows
WHERE customer_id IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY customer_id, batch_day)
