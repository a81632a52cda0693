-- Every customer id with the least id that shared contacts lead to.
WITH RECURSIVE contacts AS (
    SELECT customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM customer_rows
    WHERE customer_id IS NOT NULL AND contains(email, '@')
    UNION
    SELECT customer_id, clean_phone
    FROM customer_rows
    WHERE customer_id IS NOT NULL AND length(clean_phone) = 12 AND replace(clean_phone, clean_phone[1], '') <> '--'
), links AS (
    SELECT customer_id AS one, min(customer_id) OVER (PARTITION BY contact) AS other FROM contacts
), neighbours AS (
    SELECT one, other FROM links UNION SELECT other, one FROM links
), reached AS (
    SELECT DISTINCT customer_id AS origin, customer_id
    FROM customer_rows
    WHERE customer_id NOT IN (SELECT one FROM links WHERE other < one) AND customer_id IS NOT NULL
    UNION
    SELECT origin, other FROM reached JOIN neighbours ON one = customer_id
)
SELECT customer_id, min(origin) AS master_id FROM reached GROUP BY customer_id
