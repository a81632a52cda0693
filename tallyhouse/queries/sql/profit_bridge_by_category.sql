WITH sold AS (
    SELECT category, product_id, year, sum(quantity)::DOUBLE AS units, sum(profit * 100)::DOUBLE AS cents
    FROM labelled_lines
    WHERE year IS NOT NULL AND profit IS NOT NULL AND quantity > 0
    GROUP BY ALL
), compared AS (
    SELECT coalesce(later.category, earlier.category) AS category, coalesce(later.year, earlier.year + 1) AS year,
        later.cents AS now, earlier.cents AS before,
        round_even(earlier.cents * (later.units - earlier.units) / earlier.units, 0) AS volume
    FROM sold later
    FULL JOIN sold earlier ON later.product_id IS NOT DISTINCT FROM earlier.product_id AND later.year = earlier.year + 1
)
SELECT category, year, sum(before) / 100 AS previous_profit,
    coalesce(sum(volume), 0) / 100 AS volume_effect,
    coalesce(sum(now - before - volume), 0) / 100 AS margin_effect,
    coalesce(sum(now) FILTER (before IS NULL), 0) / 100 AS new_products,
    coalesce(sum(-before) FILTER (now IS NULL), 0) / 100 AS dropped_products,
    sum(now) / 100 AS profit
FROM compared
GROUP BY category, year
HAVING count(now) > 0 AND count(before) > 0
