WITH delivered AS (
    SELECT 'customer_id' AS column_name, customer_id AS key_value, batch_day FROM customer_rows
    UNION
    SELECT 'product_id', product_id, batch_day FROM product_rows
), stale AS (
    SELECT column_name, key_value, max(batch_day) AS last_delivered,
        (max(max(batch_day)) OVER (PARTITION BY column_name) - max(batch_day))::INT AS days_absent
    FROM delivered
    GROUP BY column_name, key_value
    QUALIFY days_absent > 0 AND key_value IS NOT NULL
), used AS (
    SELECT unnest(['customer_id', 'product_id']) AS column_name, unnest([customer_id, product_id]) AS key_value,
        timezone('UTC', _processing_date)::DATE AS batch_day, profit
    FROM lines
)
SELECT s.*, count(batch_day) AS lines_since, sum(profit)::DOUBLE AS profit_since
FROM stale s
LEFT JOIN used u ON u.column_name = s.column_name AND u.key_value = s.key_value AND batch_day > last_delivered
GROUP BY ALL
