-- uses: document_words
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS run
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    ifnull(places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS places FROM covered GROUP BY doc_id) USING (doc_id)
