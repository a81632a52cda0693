WITH judged AS (
    SELECT *, NOT EXISTS (
        FROM lines WHERE lines.customer_id = c.customer_id AND (order_date IS NULL OR order_date >= DATE '2023-03-18')
    ) AS erased
    FROM bronze_customers c
)
SELECT customer_id, if(erased, NULL, customer_name) AS customer_name, if(erased, NULL, email) AS email,
    if(erased, NULL, phone) AS phone, if(erased, NULL, address) AS address, segment, country, city, _processing_date,
    erased
FROM judged
