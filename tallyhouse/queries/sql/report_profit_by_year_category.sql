SELECT year(order_date)::INT AS year, coalesce(category, 'NA') AS product_category, sum(profit)::DOUBLE AS profit
FROM facts
GROUP BY year, category
ORDER BY year NULLS FIRST, product_category
