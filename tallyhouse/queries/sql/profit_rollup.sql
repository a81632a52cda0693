SELECT (3 - grouping(year) - grouping(category) - grouping(sub_category))::INT AS depth, year, category, sub_category,
    count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(profit)::DOUBLE AS profit
FROM labelled_lines
GROUP BY ROLLUP (year, category, sub_category)
HAVING count(*) > 0
