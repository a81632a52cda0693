SELECT year(order_date)::INT AS year, customer_id, customer_name, sum(profit)::DOUBLE AS profit
FROM facts
GROUP BY ALL
ORDER BY year NULLS FIRST, customer_id NULLS FIRST
