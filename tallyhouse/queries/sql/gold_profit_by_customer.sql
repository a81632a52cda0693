SELECT customer_id, customer_name, sum(profit)::DOUBLE AS profit_by_customer
FROM facts
GROUP BY ALL
