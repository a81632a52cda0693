WITH compared AS (
    SELECT l.batch_day, unnest([
        {column_name: 'order_id', differs: l.order_id IS DISTINCT FROM e.order_id},
        {column_name: 'order_date', differs: l.order_date IS DISTINCT FROM e.order_date},
        {column_name: 'ship_date', differs: l.ship_date IS DISTINCT FROM e.ship_date},
        {column_name: 'ship_mode', differs: l.ship_mode IS DISTINCT FROM e.ship_mode},
        {column_name: 'customer_id', differs: l.customer_id IS DISTINCT FROM e.customer_id},
        {column_name: 'product_id', differs: l.product_id IS DISTINCT FROM e.product_id},
        {column_name: 'quantity', differs: l.quantity IS DISTINCT FROM e.quantity},
        {column_name: 'price', differs: l.price IS DISTINCT FROM e.price},
        {column_name: 'discount', differs: l.discount IS DISTINCT FROM e.discount},
        {column_name: 'profit', differs: l.profit IS DISTINCT FROM e.profit}
    ], recursive := true)
    FROM daily_lines l
    ASOF JOIN daily_lines e ON l.row_id = e.row_id AND l.batch_day > e.batch_day
)
SELECT batch_day, column_name, count(*) AS resent_lines, count(*) FILTER (differs) AS corrected_lines
FROM compared
GROUP BY ALL
