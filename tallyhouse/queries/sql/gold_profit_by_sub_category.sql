SELECT coalesce(facts.sub_category, 'NA') AS sub_category, sum(profit)::DOUBLE AS profit_by_sub_category
FROM facts
GROUP BY facts.sub_category
