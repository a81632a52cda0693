WITH changed AS (
    SELECT product_id, state, category, sub_category, clean_name AS product_name, unit_price, batch_day
    FROM daily_products
    QUALIFY [category, sub_category, clean_name, unit_price] IS DISTINCT FROM
        lag([category, sub_category, clean_name, unit_price]) OVER (PARTITION BY product_id, state ORDER BY batch_day)
)
SELECT * EXCLUDE (batch_day), (row_number() OVER by_day)::INT AS version_number,
    batch_day AS valid_from, lead(batch_day) OVER by_day AS valid_to
FROM changed
WINDOW by_day AS (PARTITION BY product_id, state ORDER BY batch_day)
