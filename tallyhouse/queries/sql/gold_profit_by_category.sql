SELECT coalesce(facts.category, 'NA') AS category, sum(profit)::DOUBLE AS profit_by_category
FROM facts
GROUP BY facts.category
