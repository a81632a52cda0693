-- Raw product rows with their cleaned name.
SELECT *,
    timezone('UTC', _processing_date)::DATE AS batch_day,
    replace(regexp_replace(product_name, '^"|"(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', '\1', 'g'), '""', '"')
        AS clean_name,
    row_number() OVER (ORDER BY _processing_date, category NULLS FIRST, sub_category NULLS FIRST,
        product_name NULLS FIRST, state NULLS FIRST, unit_price NULLS FIRST) AS recency
FROM bronze_products
