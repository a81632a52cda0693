SELECT customer_id, 'name_emptied' AS finding, customer_name AS raw_value, clean_name AS cleaned_value
FROM customers WHERE NOT regexp_matches(clean_name, '[A-Za-z]')
UNION ALL
SELECT customer_id, 'name_non_ascii', customer_name, clean_name
FROM customers WHERE strlen(customer_name) > length(customer_name)
UNION ALL
SELECT customer_id, 'name_one_word', customer_name, clean_name
FROM customers
WHERE regexp_matches(customer_name, '(?s)[A-Za-z].* .*[A-Za-z]')
    AND NOT regexp_matches(clean_name, '(?s)[A-Za-z].* .*[A-Za-z]')
UNION ALL
SELECT customer_id, 'phone_dropped', phone, clean_phone
FROM customers WHERE phone IS NOT NULL AND clean_phone IS NULL
UNION ALL
SELECT customer_id, 'phone_digit_count', phone, clean_phone
FROM customers WHERE length(digits) <> 10
