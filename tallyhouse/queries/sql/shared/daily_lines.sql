-- Each batch day's version of the order lines delivered on it.
SELECT row_id, order_id, ordered_on AS order_date, shipped_on AS ship_date, ship_mode, customer_id, product_id,
    quantity, price, discount, amount AS profit, batch_day
FROM order_rows
WHERE row_id IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY row_id, batch_day)
