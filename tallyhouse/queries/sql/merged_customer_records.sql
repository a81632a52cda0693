SELECT master_id, count(*) AS id_count,
    last(clean_name ORDER BY _processing_date, clean_name) FILTER (trim(clean_name, ' ') NOT IN ('', 'NA'))
        AS customer_name,
    last(email ORDER BY _processing_date, email) FILTER (contains(email, '@')) AS email,
    last(clean_phone ORDER BY _processing_date, clean_phone)
        FILTER (length(clean_phone) = 12 AND replace(clean_phone, clean_phone[1], '') <> '--') AS phone,
    last(address ORDER BY _processing_date, address) FILTER (trim(address, ' ') <> '') AS address,
    last(segment ORDER BY _processing_date, segment) FILTER (trim(segment, ' ') <> '') AS segment,
    last(country ORDER BY _processing_date, country) FILTER (trim(country, ' ') <> '') AS country,
    last(city ORDER BY _processing_date, city) FILTER (trim(city, ' ') <> '') AS city
FROM customers
JOIN identities USING (customer_id)
GROUP BY master_id
