WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own
    FROM (SELECT DISTINCT order_id, product_id FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS order_count,
    count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.own * b.own) AS lift
FROM contents a
JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.own, b.own
HAVING count(*) >= 3
