-- The latest row of every customer.
SELECT *
FROM customer_rows
WHERE customer_id IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY customer_id)
