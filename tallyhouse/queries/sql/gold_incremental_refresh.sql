WITH earlier AS (
    SELECT year(order_date) AS year, customer_id, sum(profit) AS profit
    FROM (
        SELECT * FROM daily_lines WHERE batch_day < DATE '2024-03-18'
        QUALIFY batch_day = max(batch_day) OVER (PARTITION BY row_id)
    )
    GROUP BY ALL
), present AS (
    SELECT year(order_date)::INT AS year, customer_id, count(*) AS line_count, sum(profit) AS profit
    FROM lines
    GROUP BY ALL
)
SELECT p.year, p.customer_id, p.line_count, p.profit::DOUBLE AS profit,
    (coalesce(p.profit, 0) - coalesce(e.profit, 0))::DOUBLE AS profit_change
FROM present p
LEFT JOIN earlier e ON e.year IS NOT DISTINCT FROM p.year AND e.customer_id IS NOT DISTINCT FROM p.customer_id
