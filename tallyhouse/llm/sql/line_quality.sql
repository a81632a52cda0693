WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT place - back) AS n_repeat_words
    FROM (SELECT * FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
        range(5) steps(back)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(body, chr(10)) AS parts FROM texts)
), judged AS (
    SELECT *,
        regexp_matches(line, '[^ \t-\r]') AS worded,
        len(regexp_extract_all(line, '[|•·›]|[ \t-\r][»>/][ \t-\r]')) + 1 AS items,
        len(regexp_extract_all(line, '[#*$%&|<>{}~^]|[!?]{2,}')) AS noise,
        CASE WHEN NOT worded THEN NULL
            WHEN items >= 3 AND length(line) <= 25 * items THEN 'navigation'
            WHEN length(line) <= 200 AND lower(regexp_replace(line, '^[^\pL\pN_]+|[^\pL\pN_]+$', '', 'g')) IN (
                'about us', 'back to top', 'contact us', 'home', 'log in', 'main menu', 'next page', 'previous page',
                'read more', 'sign in', 'sign up', 'skip to content') THEN 'navigation'
            WHEN length(line) <= 200 AND regexp_matches(lower(line),
                '©|all rights reserved|cookie policy|enable javascript|licensed under|lorem ipsum|privacy policy'
                || '|released under the|subscribe to our newsletter|terms of (service|use)|uses? cookies')
                THEN 'boilerplate'
            WHEN NOT regexp_matches(line, '[.!?:;…。！？؟।]["''”’»)\]]*[ \t-\r]*$') THEN 'punctuation'
            WHEN noise >= 2 AND 20 * noise > length(line) THEN 'punctuation'
        END AS fault
    FROM lines
), cleaned AS (
    SELECT doc_id,
        count(*) FILTER (worded) - count(DISTINCT line) FILTER (worded) AS n_dup_lines,
        count(*) FILTER (fault = 'navigation') AS n_navigation_lines,
        count(*) FILTER (fault = 'boilerplate') AS n_boilerplate_lines,
        count(*) FILTER (fault = 'punctuation') AS n_punctuation_lines,
        coalesce(sum(length(line)) FILTER (fault IS NOT NULL) / sum(length(line)) FILTER (worded), 0) AS lost_share,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (fault IS NULL), '') AS clean_text
    FROM judged
    GROUP BY doc_id
), measured AS (
    SELECT cleaned.*,
        len(words) AS n_words,
        length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(repeats.n_repeat_words, 0) AS n_repeat_words
    FROM texts JOIN cleaned USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND lost_share <= 0.5 AS kept,
    n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_share, clean_text
FROM measured
