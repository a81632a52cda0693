-- The exact classes, from all pairs that share a shingle.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^ \t-\r]+') AS words FROM documents
), shingles AS (
    SELECT doc_id, array_to_string(five, ' ') AS shingle
    FROM (
        SELECT doc_id, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    )
    WHERE len(five) = 5
    UNION ALL
    SELECT doc_id, coalesce(array_to_string(words, ' '), '') FROM texts WHERE len(words) < 5
), bags AS (
    SELECT doc_id, shingle, count(*) AS weight, sum(count(*)) OVER (PARTITION BY doc_id) AS size
    FROM shingles
    GROUP BY doc_id, shingle
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM bags a JOIN bags b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 9 * sum(least(a.weight, b.weight)) >= 4 * (a.size + b.size)
), reached AS (
    SELECT one, other FROM links
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other
), classes AS (
    SELECT one AS doc_id, min(other) AS class_id FROM reached GROUP BY one
)
SELECT doc_id, class_id, count(*) OVER (PARTITION BY class_id) AS class_size, doc_id = class_id AS kept
FROM classes
