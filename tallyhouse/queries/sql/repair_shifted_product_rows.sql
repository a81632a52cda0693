WITH shifted AS (
    SELECT *, product_name || ',' || state AS once, product_name || ',' || state || ',' || unit_price AS twice,
        CASE WHEN len(string_split(once, '"')) % 2 = 1 THEN 'repaired'
            WHEN len(string_split(twice, '"')) % 2 = 1 THEN 'name_only' ELSE 'lost' END AS outcome,
        CASE outcome WHEN 'repaired' THEN once WHEN 'name_only' THEN twice END AS whole
    FROM bronze_products
    WHERE product_name LIKE '"%' AND len(string_split(product_name, '"')) % 2 = 0
)
SELECT product_id, _processing_date, product_name AS raw_name,
    replace(regexp_replace(whole, '^"|"(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', '\1', 'g'), '""', '"') AS product_name,
    if(outcome = 'repaired', unit_price, NULL) AS state, outcome
FROM shifted
