WITH pages AS (
    SELECT *, md5(coalesce(text, '')) AS page, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare
    FROM (
        SELECT doc_id, source, page, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM pages
    )
), judged AS (
    SELECT *,
        count(DISTINCT page) OVER (PARTITION BY source, bare) AS pages,
        count(DISTINCT page) OVER (PARTITION BY source) AS host_pages
    FROM lines
), cleaned AS (
    SELECT doc_id,
        string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped) AS rest,
        count(*) FILTER (dropped) AS n_lines_dropped
    FROM (SELECT *, bare <> '' AND pages >= 5 AND 100 * pages > host_pages AS dropped FROM judged)
    GROUP BY doc_id
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text, n_lines_dropped
FROM documents JOIN cleaned USING (doc_id)
