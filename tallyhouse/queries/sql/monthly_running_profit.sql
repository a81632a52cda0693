WITH monthly AS (
    SELECT sub_category, date_trunc('month', order_date)::DATE AS month_start, sum(profit) AS amount
    FROM labelled_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT sub_category,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly
    GROUP BY sub_category
)
SELECT sub_category, month_start, coalesce(amount, 0)::DOUBLE AS profit,
    coalesce(sum(amount) OVER (PARTITION BY sub_category, year(month_start) ORDER BY month_start), 0)::DOUBLE
        AS year_to_date,
    coalesce(sum(amount) OVER (PARTITION BY sub_category ORDER BY month_start ROWS 11 PRECEDING), 0)::DOUBLE
        AS trailing_year
FROM calendar
LEFT JOIN monthly USING (sub_category, month_start)
