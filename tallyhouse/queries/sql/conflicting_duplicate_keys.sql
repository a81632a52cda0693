SELECT source, batch_day, key_id, state, count(*) AS row_count, count(DISTINCT contents) AS variants,
    count(DISTINCT contents) FILTER (is_last) AS latest_variants
FROM (
    SELECT *, _processing_date = max(_processing_date) OVER (PARTITION BY source, batch_day, key_id, state) AS is_last
    FROM deliveries
    WHERE key_id IS NOT NULL
)
GROUP BY ALL
HAVING variants > 1
