SELECT * EXCLUDE (batch_day, ordered_on, shipped_on, amount, recency),
    concat_ws(',',
        if(row_id IS NULL, 'null_row_id', NULL),
        if(order_date IS NOT NULL AND ordered_on IS NULL, 'bad_order_date', NULL),
        if(ship_date IS NOT NULL AND shipped_on IS NULL, 'bad_ship_date', NULL),
        if(profit IS NOT NULL AND amount IS NULL, 'bad_profit', NULL)) AS reasons
FROM order_rows
WHERE reasons <> ''
