WITH days AS (
    SELECT batch_day, lead(batch_day) OVER (ORDER BY batch_day) AS next_day FROM order_rows GROUP BY batch_day
), known AS (
    SELECT d.batch_day, d.next_day, year(order_date)::INT AS year, coalesce(profit, 0) AS amount,
        min(l.batch_day) OVER versions = d.batch_day AS is_new
    FROM days d JOIN daily_lines l ON l.batch_day <= d.batch_day
    WINDOW versions AS (PARTITION BY d.batch_day, row_id)
    QUALIFY l.batch_day = max(l.batch_day) OVER versions
), both_days AS (
    SELECT batch_day, year, 1 AS line, amount AS today, if(is_new, amount, 0) AS fresh, 0 AS yesterday FROM known
    UNION ALL
    SELECT next_day, year, 0, 0, 0, amount FROM known WHERE next_day IS NOT NULL
)
SELECT batch_day, year, sum(line)::BIGINT AS line_count, sum(today)::DOUBLE AS profit,
    sum(fresh)::DOUBLE AS from_new_lines, sum(today - yesterday - fresh)::DOUBLE AS from_corrections
FROM both_days
GROUP BY ALL
