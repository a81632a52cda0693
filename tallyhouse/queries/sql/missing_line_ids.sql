WITH neighbours AS (
    SELECT row_id::HUGEINT AS id, lead(row_id) OVER (ORDER BY row_id) AS next_id
    FROM bronze_orders
    WHERE row_id IS NOT NULL
)
SELECT (id + 1)::BIGINT AS first_missing, next_id - 1 AS last_missing,
    TRY_CAST(next_id - id - 1 AS BIGINT) AS missing_ids
FROM neighbours
WHERE next_id - id > 1
