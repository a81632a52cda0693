WITH versions AS (
    SELECT 'customers' AS source, batch_day, [customer_id] AS record,
        [clean_name, email, clean_phone, address, segment, country, city] AS contents
    FROM daily_customers
    UNION ALL
    SELECT 'products', batch_day, [product_id, state], [category, sub_category, clean_name, unit_price]
    FROM daily_products
), days AS (
    SELECT unnest(['customers', 'products']) AS source, batch_day FROM (SELECT DISTINCT batch_day FROM deliveries)
), seen AS (
    SELECT source, days.batch_day, record,
        any_value(contents) FILTER (versions.batch_day = days.batch_day) AS today,
        arg_max(contents, versions.batch_day) FILTER (versions.batch_day < days.batch_day) AS before
    FROM days
    LEFT JOIN versions USING (source)
    GROUP BY ALL
)
SELECT source, batch_day,
    count(*) FILTER (today IS NOT NULL AND before IS NULL) AS new_records,
    count(*) FILTER (today IS NOT NULL AND before IS NOT NULL AND today IS DISTINCT FROM before) AS changed_records,
    count(*) FILTER (today IS NOT NULL AND today IS NOT DISTINCT FROM before) AS unchanged_records,
    count(*) FILTER (today IS NULL AND before IS NOT NULL) AS absent_records
FROM seen
GROUP BY ALL
