WITH winners AS (
    SELECT row_id, order_id, order_date AS raw_date, trim(order_date, ' ') AS text, ordered_on
    FROM order_rows
    WHERE row_id IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY row_id)
), tried AS (
    SELECT *,
        CASE WHEN contains(text, '0000') THEN NULL
            WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(text, '%Y-%m-%d')
            WHEN regexp_full_match(text, '\d\d?\.\d\d?\.\d{4}') THEN try_strptime(text, '%d.%m.%Y')
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?')
                THEN try_strptime(split_part(text, ' ', 1), '%d/%m/%Y')
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d\d')
                THEN try_strptime(text[:-3] || '20' || right(text, 2), '%d/%m/%Y')
        END::DATE AS reread,
        CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') AND NOT contains(text, '0000')
            THEN try_strptime(text, '%m/%d/%Y') END::DATE AS swapped,
        (
            SELECT min(ordered_on) FROM winners sibling WHERE sibling.order_id = line.order_id
            HAVING count(DISTINCT ordered_on) = 1
        ) AS shared
    FROM winners line
    WHERE ordered_on IS NULL
)
SELECT row_id, order_id, raw_date, coalesce(reread, swapped, shared) AS order_date,
    CASE WHEN reread IS NOT NULL THEN 'other_notation' WHEN swapped IS NOT NULL THEN 'month_first'
        WHEN shared IS NOT NULL THEN 'same_order' ELSE 'lost' END AS method
FROM tried
