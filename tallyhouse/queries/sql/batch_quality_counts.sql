SELECT source, batch_day, count(*) AS input_rows, count(*) - count(key_id) AS null_key_rows,
    count(key_id) - count(DISTINCT whole_row) AS repeated_rows,
    count(DISTINCT whole_row) - count(DISTINCT whole_key) AS superseded_rows,
    count(DISTINCT whole_key) AS kept_rows
FROM (
    SELECT *,
        CASE WHEN key_id IS NOT NULL THEN [key_id, state] END AS whole_key,
        CASE WHEN key_id IS NOT NULL THEN [key_id, state, _processing_date::VARCHAR] || contents END AS whole_row
    FROM deliveries
)
GROUP BY ALL
