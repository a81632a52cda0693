WITH rejected AS (
    SELECT order_id, product_id, count(*) AS row_count, sum(amount)::DOUBLE AS profit
    FROM (SELECT DISTINCT * EXCLUDE (_processing_date, batch_day, recency) FROM order_rows WHERE row_id IS NULL)
    GROUP BY ALL
), matched AS (
    SELECT *,
        (
            SELECT min(row_id) FROM bronze_orders
            WHERE order_id = r.order_id AND product_id IS NOT DISTINCT FROM r.product_id
        ) AS same_line,
        (SELECT count(row_id) FROM bronze_orders WHERE order_id = r.order_id) AS siblings
    FROM rejected r
)
SELECT order_id, product_id, row_count, profit,
    CASE WHEN same_line IS NOT NULL THEN 'known_line' WHEN siblings > 0 THEN 'missing_line' ELSE 'missing_order' END
        AS outcome,
    same_line AS likely_row_id
FROM matched
