-- Every line once per state of its product.
SELECT l.*, c.clean_name AS customer_name, c.country, p.category, p.sub_category
FROM lines l
LEFT JOIN customers c USING (customer_id)
LEFT JOIN products p USING (product_id)
