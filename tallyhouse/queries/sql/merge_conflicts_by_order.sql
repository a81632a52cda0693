WITH arriving AS (
    SELECT batch_day, order_id, list(row_id) AS ids FROM daily_lines GROUP BY ALL
)
SELECT a.batch_day, a.order_id, len(ids) AS batch_lines, count(DISTINCT row_id) AS earlier_lines,
    count(DISTINCT row_id) FILTER (NOT list_contains(ids, row_id)) AS lines_at_risk,
    CASE WHEN batch_lines > 1 THEN 'ambiguous' WHEN lines_at_risk > 0 THEN 'overwrites' ELSE 'safe' END AS outcome
FROM arriving a
JOIN daily_lines e ON e.order_id = a.order_id AND e.batch_day < a.batch_day
GROUP BY a.batch_day, a.order_id, ids
