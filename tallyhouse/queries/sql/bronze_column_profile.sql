WITH cells AS (
    SELECT 'orders' AS source, batch_day, column_name, value
    FROM order_rows UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (order_id, order_date, ship_date, ship_mode, customer_id, product_id, profit))
    UNION ALL
    SELECT 'customers', batch_day, column_name, value
    FROM customer_rows UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (customer_id, customer_name, email, phone, address, segment, country, city))
    UNION ALL
    SELECT 'products', batch_day, column_name, value
    FROM product_rows UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (product_id, category, sub_category, product_name, state, unit_price))
)
SELECT source, batch_day, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(*) FILTER (NOT regexp_full_match(value, ' *') AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM cells
GROUP BY ALL
