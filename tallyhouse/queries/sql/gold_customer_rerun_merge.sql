WITH first_run AS (
    SELECT customer_id, clean_name AS customer_name, sum(amount)::DOUBLE AS profit_by_customer, 1 AS run_number
    FROM (
        SELECT * FROM order_rows WHERE row_id IS NOT NULL AND batch_day < DATE '2024-03-18'
        QUALIFY recency = max(recency) OVER (PARTITION BY row_id)
    )
    LEFT JOIN (
        SELECT * FROM customer_rows WHERE batch_day < DATE '2024-03-18'
        QUALIFY recency = max(recency) OVER (PARTITION BY customer_id)
    ) USING (customer_id)
    LEFT JOIN (
        SELECT DISTINCT product_id, state FROM product_rows WHERE batch_day < DATE '2024-03-18'
    ) USING (product_id)
    GROUP BY ALL
), second_run AS (
    SELECT customer_id, customer_name, sum(profit)::DOUBLE AS profit_by_customer, 2 AS run_number
    FROM facts
    GROUP BY ALL
)
SELECT * FROM first_run ANTI JOIN second_run USING (customer_id)
UNION ALL
SELECT * FROM second_run
