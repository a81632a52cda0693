WITH stored AS (
    SELECT * EXCLUDE (batch_day) FROM daily_facts WHERE batch_day = DATE '2024-03-18'
), arriving AS (
    SELECT * EXCLUDE (batch_day) FROM daily_facts WHERE batch_day = DATE '2024-03-19'
), single AS (
    SELECT * FROM arriving QUALIFY count(*) OVER (PARTITION BY order_id) = 1
)
SELECT * FROM stored ANTI JOIN single USING (order_id)
UNION ALL
SELECT single.* FROM single JOIN stored USING (order_id)
UNION ALL
SELECT * FROM arriving ANTI JOIN stored USING (order_id)
