WITH winners AS (
    SELECT row_id, profit AS raw_profit, regexp_replace(trim(profit, ' '), '^\$', '') AS text, amount
    FROM order_rows
    WHERE row_id IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY row_id)
), tried AS (
    SELECT *,
        if(regexp_full_match(text, '\([0-9.,]+\)'), '-' || text[2:-2], text) AS signed,
        if(regexp_full_match(signed, '-?\d+,\d\d?'), replace(signed, ',', '.'), signed) AS plain,
        round(TRY_CAST(
            nullif(regexp_extract(plain, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1), '')
            AS DECIMAL(38, 20)), 2)::DECIMAL(20, 2) AS reread,
        (
            SELECT amount FROM order_rows version WHERE version.row_id = line.row_id AND amount IS NOT NULL
            ORDER BY _processing_date DESC, amount DESC LIMIT 1
        ) AS earlier
    FROM winners line
    WHERE amount IS NULL
)
SELECT row_id, raw_profit, coalesce(reread, earlier)::DOUBLE AS profit,
    CASE WHEN reread IS NOT NULL THEN 'other_notation' WHEN earlier IS NOT NULL THEN 'other_version' ELSE 'lost' END
        AS method
FROM tried
