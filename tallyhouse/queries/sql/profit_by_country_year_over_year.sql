WITH yearly AS (
    SELECT coalesce(country, 'NA') AS country, year(order_date)::INT AS year,
        count(DISTINCT customer_id) AS customer_count, sum(profit) AS profit
    FROM lines LEFT JOIN customers USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT y.country, y.year, y.customer_count, y.profit::DOUBLE AS profit, p.profit::DOUBLE AS previous_profit,
    (y.profit - p.profit)::DOUBLE AS profit_change
FROM yearly y
LEFT JOIN yearly p ON p.country = y.country AND p.year = y.year - 1
