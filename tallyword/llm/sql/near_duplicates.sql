-- Groups of documents linked by 85% of their five-word shingles, from all pairs that share one.
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
               concat_ws(
                   ' ', unnest(words), unnest(words[2:]), unnest(words[3:]), unnest(words[4:]), unnest(words[5:])
               ) AS shingle
        FROM {{lowered_words}}
    )
    WHERE place <= greatest(n_words - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
