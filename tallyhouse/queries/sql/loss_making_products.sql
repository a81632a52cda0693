SELECT product_id, clean_name AS product_name, coalesce(category, 'NA') AS category, count(*) AS line_count,
    count(*) FILTER (l.profit < 0) AS loss_lines, sum(l.profit)::DOUBLE AS profit,
    coalesce(sum(l.profit) FILTER (discount > 0 AND isfinite(discount)), 0)::DOUBLE AS discounted_profit
FROM lines l
LEFT JOIN product_catalog USING (product_id)
WHERE product_id IS NOT NULL AND l.profit IS NOT NULL
GROUP BY ALL
HAVING sum(l.profit) < 0
