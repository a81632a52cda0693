-- The latest row of every product in each of its states.
SELECT * REPLACE (coalesce(category, 'NA') AS category, coalesce(sub_category, 'NA') AS sub_category)
FROM product_rows
WHERE product_id IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY product_id, state)
