WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, date_trunc('month', order_date))::INT AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers, sum(profit)::DOUBLE AS profit
FROM dated
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL) USING (cohort_month)
GROUP BY ALL
