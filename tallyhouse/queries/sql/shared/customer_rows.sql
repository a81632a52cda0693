-- Raw customer rows with their cleaned name and phone.
SELECT *,
    timezone('UTC', _processing_date)::DATE AS batch_day,
    coalesce(regexp_replace(
        regexp_replace(trim(customer_name, ' '), '[^A-Za-z''\t-\r ]', '', 'g'),
        '[''\t-\r ]{2,}|([a-z])[''\t-\r ]([a-z])', '\1\2', 'g'), 'NA') AS clean_name,
    CASE WHEN length(phone) >= 10 THEN regexp_replace(
        regexp_replace(regexp_replace(phone, 'x[0-9]+', '', 'g'), '001[-.]', '', 'g'), '[^0-9]', '', 'g') END AS digits,
    CASE WHEN digits IS NOT NULL THEN
        if(length(digits) >= 3, digits[1:3], '') || '-' || if(length(digits) >= 6, digits[4:6], '') || '-'
        || if(length(digits) >= 4, right(digits, 4), '') END AS clean_phone,
    row_number() OVER (ORDER BY _processing_date, customer_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST,
        address NULLS FIRST, segment NULLS FIRST, country NULLS FIRST, city NULLS FIRST) AS recency
FROM bronze_customers
