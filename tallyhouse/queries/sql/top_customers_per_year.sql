WITH totals AS (
    SELECT year(order_date)::INT AS year, customer_id, sum(profit) AS amount
    FROM lines
    WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND profit IS NOT NULL
    GROUP BY ALL
)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY amount DESC, customer_id))::INT AS place,
    customer_id, clean_name AS customer_name, amount::DOUBLE AS profit
FROM totals
LEFT JOIN customers USING (customer_id)
QUALIFY place <= 10
