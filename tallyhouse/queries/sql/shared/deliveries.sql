-- The rows of all three raw tables, with their key and their contents as text.
SELECT 'orders' AS source, batch_day, _processing_date, row_id::VARCHAR AS key_id, NULL::VARCHAR AS state,
    [order_id, order_date, ship_date, ship_mode, customer_id, product_id, quantity::VARCHAR,
        if(price = 0, '0', price::VARCHAR), if(discount = 0, '0', discount::VARCHAR), profit] AS contents
FROM order_rows
UNION ALL
SELECT 'customers', batch_day, _processing_date, customer_id, NULL,
    [customer_name, email, phone, address, segment, country, city]
FROM customer_rows
UNION ALL
SELECT 'products', batch_day, _processing_date, product_id, state, [category, sub_category, product_name, unit_price]
FROM product_rows
