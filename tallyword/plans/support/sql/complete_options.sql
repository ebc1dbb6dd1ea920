WITH asked AS (
    SELECT call_id, regexp_extract_all(transcript, '[^ \t\n\v\f\r]+') AS said,
        unnest(['warm', 'nucleus', 'short', 'single']) AS setting, unnest([50, 50, 10, 1]) AS allowed
    FROM call_transcripts
)
SELECT call_id, setting, array_to_string(said[:allowed], ' ') AS response,
    len(said[:allowed])::INTEGER AS completion_tokens
FROM asked
