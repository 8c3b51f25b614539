SELECT doc_id, ifnull(text, '') AS text, regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
