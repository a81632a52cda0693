WITH used AS (
    SELECT batch_day, 'customer_id' AS column_name, customer_id AS id, profit FROM daily_lines
    UNION ALL
    SELECT batch_day, 'product_id', product_id, profit FROM daily_lines
), delivered AS (
    SELECT batch_day AS day, 'customer_id' AS kind, customer_id AS known FROM customer_rows
    UNION
    SELECT batch_day, 'product_id', product_id FROM product_rows
), judged AS (
    SELECT *, CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN EXISTS (FROM delivered WHERE kind = column_name AND known = id AND day = batch_day) THEN 'same_day'
        WHEN EXISTS (FROM delivered WHERE kind = column_name AND known = id AND day < batch_day) THEN 'earlier'
        WHEN EXISTS (FROM delivered WHERE kind = column_name AND known = id) THEN 'later'
        ELSE 'never' END AS outcome
    FROM used
)
SELECT batch_day, column_name, outcome, count(*) AS line_count, sum(profit)::DOUBLE AS profit FROM judged GROUP BY ALL
