-- Raw order rows with their values read, numbered so that a record's latest row has its greatest recency.
SELECT *,
    timezone('UTC', _processing_date)::DATE AS batch_day,
    CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND order_date NOT LIKE '%0000'
        THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS ordered_on,
    CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND ship_date NOT LIKE '%0000'
        THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS shipped_on,
    round(TRY_CAST(
        nullif(regexp_extract(profit, '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$', 1), '')
        AS DECIMAL(38, 20)), 2)::DECIMAL(20, 2) AS amount,
    row_number() OVER (ORDER BY _processing_date, order_id NULLS FIRST, order_date NULLS FIRST,
        ship_date NULLS FIRST, ship_mode NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
        quantity NULLS FIRST, price NULLS FIRST, discount NULLS FIRST, profit NULLS FIRST) AS recency
FROM bronze_orders
