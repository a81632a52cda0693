SELECT order_id, min(l.customer_id) AS customer_id, min(l.order_date) AS order_date, max(ship_date) AS last_ship_date,
    count(*) AS line_count, count(DISTINCT product_id) AS product_count, sum(profit)::DOUBLE AS profit,
    count(DISTINCT l.customer_id) <= 1 AND count(DISTINCT l.order_date) <= 1 AS consistent
FROM lines l
WHERE order_id IS NOT NULL
GROUP BY order_id
