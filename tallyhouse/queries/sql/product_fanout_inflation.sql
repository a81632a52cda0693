SELECT product_id, state_count, count(*) AS line_count, sum(lines.profit)::DOUBLE AS profit,
    count(*) * (state_count - 1) AS extra_rows, sum(lines.profit * (state_count - 1))::DOUBLE AS extra_profit
FROM lines
JOIN (SELECT product_id, count(*) AS state_count FROM products GROUP BY ALL) USING (product_id)
WHERE state_count > 1
GROUP BY product_id, state_count
