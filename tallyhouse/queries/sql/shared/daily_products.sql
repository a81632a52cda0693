-- Each batch day's row of the products delivered on it, per state.
SELECT * REPLACE (coalesce(category, 'NA') AS category, coalesce(sub_category, 'NA') AS sub_category)
FROM product_rows
WHERE product_id IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY product_id, state, batch_day)
