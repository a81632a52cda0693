-- Every line once, with its year and with 'NA' for unknown labels.
SELECT l.*, year(order_date)::INT AS year,
    coalesce(category, 'NA') AS category, coalesce(sub_category, 'NA') AS sub_category
FROM lines l
LEFT JOIN product_catalog USING (product_id)
