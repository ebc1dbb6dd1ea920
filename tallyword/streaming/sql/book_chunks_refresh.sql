WITH chunks AS {{page_chunks}}, slots AS (
    SELECT doc_path, page_num, ('0x' || md5(lower(term))[:8])::BIGINT % 768 AS slot, count(*) AS filling
    FROM (SELECT *, unnest(regexp_extract_all(chunk_text, '[\pL\pN]+')) AS term FROM chunks)
    GROUP BY ALL
)
SELECT doc_path, page_num, length(chunk_text)::INTEGER AS chunk_length, count(slot)::INTEGER AS filled_slots,
    first(slot ORDER BY filling DESC, slot)::INTEGER AS top_slot
FROM chunks
LEFT JOIN slots USING (doc_path, page_num)
GROUP BY ALL
