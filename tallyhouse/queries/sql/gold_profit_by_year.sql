SELECT year(order_date)::INT AS year, sum(profit)::DOUBLE AS profit_by_year
FROM facts
GROUP BY ALL
