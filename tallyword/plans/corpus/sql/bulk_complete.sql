SELECT doc_id, array_to_string(list_reverse(list_reverse(said)[:20]), ' ') AS response
FROM (SELECT doc_id, regexp_extract_all('Summarize: ' || text, '[^ \t\n\v\f\r]+') AS said FROM documents)
