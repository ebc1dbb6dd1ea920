WITH dictionary AS (
    SELECT detail, arg_min(name, code) AS german
    FROM lookups
    WHERE list_name = 'glossary' AND extra = 'de'
    GROUP BY detail
), calls AS (
    SELECT call_id, en_transcript
    FROM {{translate_transcripts}} JOIN call_transcripts USING (call_id)
    WHERE language = 'German'
), pieces AS (
    SELECT call_id, unnest(runs) AS piece, generate_subscripts(runs, 1) AS place
    FROM (SELECT call_id, regexp_extract_all(en_transcript, '\pL+|\PL+') AS runs FROM calls)
), translated AS (
    SELECT call_id, string_agg(coalesce(german, piece), '' ORDER BY place) AS text
    FROM pieces
    LEFT JOIN dictionary ON detail = if(regexp_matches(piece, '\pL'), lower(piece), NULL)
    GROUP BY call_id
)
SELECT call_id, en_transcript, coalesce(text, en_transcript) AS de_transcript
FROM calls
LEFT JOIN translated USING (call_id)
