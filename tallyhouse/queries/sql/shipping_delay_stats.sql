WITH grouped AS (
    SELECT year(order_date)::INT AS year, ship_mode,
        count(*) FILTER (ship_date >= order_date) AS line_count,
        count(*) FILTER (ship_date < order_date) AS negative_lines,
        list_sort(list((ship_date - order_date)::INT) FILTER (ship_date >= order_date)) AS delays
    FROM lines
    WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), list_avg(delays) AS mean_days, delays[(line_count + 1) // 2] AS median_days,
    delays[(95 * line_count + 99) // 100] AS p95_days, delays[line_count] AS max_days
FROM grouped
