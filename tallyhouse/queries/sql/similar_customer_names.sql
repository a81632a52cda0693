WITH named AS (
    SELECT customer_id, city, lower(regexp_replace(customer_name, '[^A-Za-z]', '', 'g')) AS letters
    FROM customers
    WHERE letters <> ''
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.city,
    levenshtein(a.letters, b.letters)::INT AS distance
FROM named a
JOIN named b ON a.city = b.city AND a.customer_id < b.customer_id
WHERE distance <= 1
