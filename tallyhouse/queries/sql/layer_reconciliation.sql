WITH stages AS (
    SELECT 'raw' AS stage, ordered_on, amount FROM order_rows
    UNION ALL
    SELECT 'keyed', ordered_on, amount FROM order_rows WHERE row_id IS NOT NULL
    UNION ALL
    SELECT 'distinct', ordered_on, amount
    FROM (SELECT DISTINCT * EXCLUDE (recency) FROM order_rows WHERE row_id IS NOT NULL)
    UNION ALL
    SELECT 'latest', order_date, profit FROM lines
    UNION ALL
    SELECT 'joined', order_date, profit FROM lines LEFT JOIN products USING (product_id)
)
SELECT stage, year(ordered_on)::INT AS year, count(*) AS row_count, count(*) - count(amount) AS null_profit_rows,
    sum(amount)::DOUBLE AS profit
FROM stages
GROUP BY ALL
