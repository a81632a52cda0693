WITH judged AS (
    SELECT *, timezone('UTC', _processing_date)::DATE AS loaded_on,
        first_customer_day > loaded_on AS late_customer, first_product_day > loaded_on AS late_product
    FROM enriched_lines
    LEFT JOIN (
        SELECT customer_id, min(batch_day) AS first_customer_day FROM customer_rows GROUP BY ALL
    ) USING (customer_id)
    LEFT JOIN (
        SELECT product_id, min(batch_day) AS first_product_day FROM product_rows GROUP BY ALL
    ) USING (product_id)
)
SELECT row_id, loaded_on AS batch_day,
    if(late_customer, customer_name, NULL) AS customer_name, if(late_customer, country, NULL) AS country,
    if(late_product, category, NULL) AS category, if(late_product, sub_category, NULL) AS sub_category
FROM judged
WHERE late_customer OR late_product
