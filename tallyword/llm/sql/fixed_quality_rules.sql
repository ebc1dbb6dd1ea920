-- The counts behind the two fixed quality rules, and whether a document fails one of them.
WITH parts AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           list_filter(
               string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM documents
),
repeated_runs AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, generate_subscripts(words, 1) AS place,
               unnest(words) || ' ' || unnest(words[2:]) || ' ' || unnest(words[3:]) AS run
        FROM parts
    )
    WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS covered
    FROM repeated_runs, range(3) AS shifts(shift)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
