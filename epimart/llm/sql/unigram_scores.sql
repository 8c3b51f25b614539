-- uses: document_words
-- The empty string stands for the end token. DuckDB has no crc32 of its own; the caller supplies it.
WITH split AS (
    SELECT doc_id, crc32(doc_id::TEXT) % 7 = 2 AS held_out, unnest(list_append(words, '')) AS word
    FROM document_words
), tokens AS (
    SELECT *, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token FROM split
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT ifnull(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((ifnull(seen, 0) + 1) / (SELECT ifnull(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
