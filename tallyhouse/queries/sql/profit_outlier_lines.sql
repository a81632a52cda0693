WITH quartiles AS (
    SELECT product_id, list_sort(list(profit))[(count(*) + 3) // 4] AS low,
        list_sort(list(profit))[(3 * count(*) + 3) // 4] AS high
    FROM lines
    WHERE profit IS NOT NULL
    GROUP BY product_id
)
SELECT row_id, product_id, profit::DOUBLE AS profit, low::DOUBLE AS lower_quartile, high::DOUBLE AS upper_quartile
FROM lines l
JOIN quartiles USING (product_id)
WHERE l.profit < low - 3 * (high - low) OR l.profit > high + 3 * (high - low)
