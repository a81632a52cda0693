WITH priced AS (
    SELECT sub_category, round_even(discount * 100, 0)::INT AS discount_percent,
        quantity * round_even(price * 100, 0) AS list_cents, profit
    FROM labelled_lines
    WHERE profit IS NOT NULL AND quantity IS NOT NULL AND isfinite(price) AND discount BETWEEN 0 AND 1
)
SELECT sub_category, discount_percent, count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_lines,
    sum(list_cents) / 100 AS list_value, sum(profit)::DOUBLE AS profit,
    sum(profit * 100)::DOUBLE / nullif(sum(list_cents), 0) AS margin
FROM priced
GROUP BY ALL
