WITH judged AS (
    SELECT source, batch_day,
        batch_day >= DATE '2024-03-18' OR (
            key_id IS NOT NULL AND row_number() OVER (PARTITION BY source, key_id, state ORDER BY batch_day DESC) = 1
        ) AS kept
    FROM deliveries
)
SELECT source, batch_day, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS archived_rows
FROM judged
GROUP BY ALL
