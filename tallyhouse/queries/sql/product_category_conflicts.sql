SELECT product_id, state_count, label_count, state AS chosen_state, category, sub_category
FROM product_catalog
JOIN (
    SELECT product_id, count(*) AS state_count, count(DISTINCT (category, sub_category)) AS label_count
    FROM products GROUP BY ALL
) USING (product_id)
WHERE label_count > 1
