WITH used AS (
    SELECT 'customer_id' AS column_name, customer_id AS key_value, profit FROM lines
    UNION ALL
    SELECT 'product_id', product_id, profit FROM lines
), delivered AS (
    SELECT 'customer_id' AS column_name, customer_id AS key_value FROM bronze_customers
    UNION
    SELECT 'product_id', product_id FROM bronze_products
), orphans AS (
    SELECT column_name, key_value, count(*) AS line_count, sum(profit)::DOUBLE AS profit
    FROM used ANTI JOIN delivered USING (column_name, key_value)
    GROUP BY ALL
)
SELECT o.*, min(d.key_value) AS suggested_id
FROM orphans o
LEFT JOIN delivered d ON d.column_name = o.column_name
    AND translate(trim(d.key_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(trim(o.key_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY ALL
