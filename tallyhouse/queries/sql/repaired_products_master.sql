WITH judged AS (
    SELECT *, product_name || ',' || state AS once, product_name || ',' || state || ',' || unit_price AS twice,
        CASE WHEN (product_name LIKE '"%' AND len(string_split(product_name, '"')) % 2 = 0) IS NOT TRUE THEN 0
            WHEN len(string_split(once, '"')) % 2 = 1 THEN 1
            WHEN len(string_split(twice, '"')) % 2 = 1 THEN 2 END AS splits
    FROM bronze_products
), mended AS (
    SELECT product_id, category, sub_category, [product_name, once, twice][splits + 1] AS whole,
        [state, unit_price][splits + 1] AS state, if(splits = 0, unit_price, NULL) AS unit_price, _processing_date
    FROM judged
    WHERE product_id IS NOT NULL
), winners AS (
    SELECT * FROM mended
    QUALIFY row_number() OVER (PARTITION BY product_id, state ORDER BY _processing_date DESC,
        category DESC NULLS LAST, sub_category DESC NULLS LAST, whole DESC NULLS LAST, unit_price DESC NULLS LAST) = 1
)
SELECT product_id, coalesce(category, 'NA') AS category, coalesce(sub_category, 'NA') AS sub_category,
    replace(regexp_replace(whole, '^"|"(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', '\1', 'g'), '""', '"') AS product_name,
    state, unit_price, _processing_date
FROM winners
