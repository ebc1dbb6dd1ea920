WITH asked AS (
    SELECT call_id, transcript, unnest(['stand-in', 'stand-inn']) AS model,
        array_to_string(regexp_extract_all(transcript, '[^ \t\n\v\f\r]+')[:10], ' ') AS reply
    FROM call_transcripts
), judged AS (
    SELECT *, transcript IS NOT NULL AND (model = 'stand-inn' OR reply = '' OR length(transcript) > 4096) AS failed
    FROM asked
)
SELECT call_id, model, if(failed, NULL, reply) AS response, failed
FROM judged
