WITH stored AS (
    SELECT * EXCLUDE (batch_day) FROM daily_lines WHERE batch_day < DATE '2024-03-18'
    QUALIFY batch_day = max(batch_day) OVER (PARTITION BY row_id)
), earlier_customers AS (
    SELECT * FROM customer_rows WHERE batch_day < DATE '2024-03-18'
    QUALIFY recency = max(recency) OVER (PARTITION BY customer_id)
), earlier_products AS (
    SELECT product_id, coalesce(category, 'NA') AS category, coalesce(sub_category, 'NA') AS sub_category
    FROM product_rows WHERE batch_day < DATE '2024-03-18'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY state NULLS LAST, recency DESC) = 1
), arriving AS (
    SELECT * EXCLUDE (_processing_date) FROM enriched_lines
    WHERE _processing_date >= TIMESTAMPTZ '2024-03-18 00:00:00+00'
)
SELECT * REPLACE (profit::DOUBLE AS profit),
    if(row_id IN (SELECT row_id FROM stored), 'updated', 'inserted') AS action
FROM arriving
UNION ALL
SELECT stored.*, clean_name, country, category, sub_category, 'kept'
FROM stored
LEFT JOIN earlier_customers USING (customer_id)
LEFT JOIN earlier_products USING (product_id)
WHERE row_id NOT IN (SELECT row_id FROM arriving)
