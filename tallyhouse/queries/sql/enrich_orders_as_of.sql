WITH with_customer AS (
    SELECT l.row_id, l.customer_id, l.product_id, l._processing_date, c.country, c._processing_date AS customer_stamp
    FROM lines l
    LEFT JOIN customer_rows c ON c.customer_id = l.customer_id AND c._processing_date <= l._processing_date
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY c.recency DESC) = 1
)
SELECT l.*, if(p.product_id IS NULL, NULL, coalesce(p.category, 'NA')) AS category, p._processing_date AS product_stamp
FROM with_customer l
LEFT JOIN product_rows p ON p.product_id = l.product_id AND p._processing_date <= l._processing_date
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY p.recency DESC) = 1
