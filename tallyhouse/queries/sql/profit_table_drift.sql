WITH stored AS (
    SELECT mart, if(mart LIKE '%category', coalesce(label, 'NA'), label) AS group_key,
        count(DISTINCT [label]) AS row_count, sum(profit) AS profit
    FROM (
        SELECT unnest(['year', 'category', 'sub_category', 'customer']) AS mart,
            unnest([year(order_date)::VARCHAR, category, sub_category, customer_id]) AS label, profit
        FROM facts
    )
    GROUP BY ALL
), recomputed AS (
    SELECT mart, group_key, sum(profit) AS profit
    FROM (
        SELECT unnest(['year', 'category', 'sub_category', 'customer']) AS mart,
            unnest([year::VARCHAR, category, sub_category, customer_id]) AS group_key, profit
        FROM labelled_lines
    )
    GROUP BY ALL
)
SELECT coalesce(s.mart, r.mart) AS mart, coalesce(s.group_key, r.group_key) AS group_key,
    CASE WHEN r.mart IS NULL THEN 'stale' WHEN s.mart IS NULL THEN 'missing' WHEN row_count > 1 THEN 'repeated'
        WHEN s.profit IS DISTINCT FROM r.profit THEN 'misstated' END AS finding,
    s.profit::DOUBLE AS stored_profit, r.profit::DOUBLE AS true_profit,
    (coalesce(s.profit, 0) - coalesce(r.profit, 0))::DOUBLE AS difference
FROM stored s
FULL JOIN recomputed r ON s.mart = r.mart AND s.group_key IS NOT DISTINCT FROM r.group_key
WHERE finding IS NOT NULL
