SELECT batch_day,
    (SELECT count(DISTINCT customer_id) FROM customer_rows c WHERE c.batch_day <= d.batch_day) AS customer_rows,
    (
        SELECT count(DISTINCT (product_id, state, if(state IS NULL, p.batch_day, NULL)))
        FROM product_rows p WHERE product_id IS NOT NULL AND p.batch_day <= d.batch_day
    ) AS product_rows,
    (SELECT count(DISTINCT row_id) FROM daily_lines l WHERE l.batch_day <= d.batch_day) AS line_count,
    (
        SELECT coalesce(sum(profit), 0)::DOUBLE
        FROM (
            SELECT arg_max_null(profit, l.batch_day) AS profit
            FROM daily_lines l WHERE l.batch_day <= d.batch_day GROUP BY row_id
        )
    ) AS profit
FROM (
    SELECT batch_day FROM order_rows UNION SELECT batch_day FROM customer_rows UNION SELECT batch_day FROM product_rows
) d
