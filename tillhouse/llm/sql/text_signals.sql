-- The quality signals of every document, and whether it fails the base rules.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
    )
    GROUP BY doc_id
),
signals AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM signals
