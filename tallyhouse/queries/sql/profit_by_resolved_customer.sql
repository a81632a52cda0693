SELECT coalesce(master_id, customer_id) AS master_id, count(DISTINCT customer_id) AS buying_ids,
    count(*) AS line_count, sum(profit)::DOUBLE AS profit
FROM lines
LEFT JOIN identities USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
