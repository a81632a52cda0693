SELECT customer_id, amount::DOUBLE AS profit, row_number() OVER ranking AS place,
    (sum(amount) OVER ranking)::DOUBLE AS running_profit,
    running_profit / sum(amount) FILTER (amount > 0) OVER () AS running_share
FROM (
    SELECT customer_id, sum(profit) AS amount
    FROM lines WHERE customer_id IS NOT NULL AND profit IS NOT NULL GROUP BY ALL
)
WINDOW ranking AS (ORDER BY amount DESC, customer_id)
