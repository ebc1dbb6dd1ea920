WITH dictionary AS (
    SELECT name, arg_min(detail, code) AS english FROM lookups WHERE list_name = 'glossary' GROUP BY name
), pieces AS (
    SELECT call_id, unnest(runs) AS piece, generate_subscripts(runs, 1) AS place
    FROM (SELECT call_id, regexp_extract_all(transcript, '\pL+|\PL+') AS runs FROM call_transcripts)
), translated AS (
    SELECT call_id, string_agg(coalesce(english, piece), '' ORDER BY place) AS text, count(english) AS replaced
    FROM pieces
    LEFT JOIN dictionary ON name = if(regexp_matches(piece, '\pL'), lower(piece), NULL)
    GROUP BY call_id
)
SELECT call_id, coalesce(text, transcript) AS en_transcript,
    coalesce(replaced, length(transcript))::INTEGER AS words_replaced
FROM call_transcripts
LEFT JOIN translated USING (call_id)
