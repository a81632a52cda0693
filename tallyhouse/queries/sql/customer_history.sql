WITH delivered AS (
    SELECT customer_id, clean_name AS customer_name, email, clean_phone AS phone, address, segment, country, city,
        batch_day
    FROM daily_customers
), changed AS (
    SELECT * FROM delivered
    QUALIFY [customer_name, email, phone, address, segment, country, city] IS DISTINCT FROM
        lag([customer_name, email, phone, address, segment, country, city])
        OVER (PARTITION BY customer_id ORDER BY batch_day)
)
SELECT * EXCLUDE (batch_day), (row_number() OVER by_day)::INT AS version_number,
    batch_day AS valid_from, lead(batch_day) OVER by_day AS valid_to
FROM changed
WINDOW by_day AS (PARTITION BY customer_id ORDER BY batch_day)
