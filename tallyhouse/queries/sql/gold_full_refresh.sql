SELECT mart, group_key, count(*) AS line_count, sum(profit)::DOUBLE AS profit
FROM (
    SELECT unnest(['year', 'category', 'sub_category', 'customer']) AS mart,
        unnest([year::VARCHAR, category, sub_category, customer_id]) AS group_key, profit
    FROM labelled_lines
)
GROUP BY ALL
