WITH sentences AS (
    SELECT doc_id, trim(unnest(pieces), E' \t\f\r' || chr(11)) AS sentence, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT doc_id, string_split(regexp_replace(text, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)) AS pieces
        FROM documents
    )
), occurrences AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, word) AS frequency
    FROM (SELECT doc_id, place, lower(unnest(regexp_extract_all(sentence, '\pL+'))) AS word FROM sentences)
), ranked AS (
    SELECT doc_id, place,
        row_number() OVER (PARTITION BY doc_id ORDER BY sum(frequency) / count(*) DESC, place) AS merit
    FROM occurrences
    GROUP BY doc_id, place
), summaries AS (
    SELECT doc_id, count(*) AS found, string_agg(sentence, ' ' ORDER BY place) FILTER (merit <= 3) AS best
    FROM ranked
    JOIN sentences USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, if(text IS NULL, NULL, ifnull(found, 0))::INTEGER AS sentence_count,
    if(text IS NULL, NULL, ifnull(best, '')) AS summary
FROM documents
LEFT JOIN summaries USING (doc_id)
