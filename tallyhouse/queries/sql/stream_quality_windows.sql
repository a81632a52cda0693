SELECT timezone('UTC', date_trunc('hour', timezone('UTC', _processing_date))) AS window_start, count(*) AS row_count,
    count(*) FILTER (row_id IS NULL) AS null_id_rows,
    count(*) FILTER (
        (order_date IS NOT NULL AND ordered_on IS NULL) OR (ship_date IS NOT NULL AND shipped_on IS NULL)
    ) AS bad_date_rows,
    count(*) FILTER (profit IS NOT NULL AND amount IS NULL) AS bad_profit_rows
FROM order_rows
GROUP BY ALL
