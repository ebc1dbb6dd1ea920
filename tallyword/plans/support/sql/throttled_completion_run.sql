-- Where each request stands after two runs of four attempts against the stand-in provider.
WITH prompts AS (
    SELECT request, count(*) AS ticket_count, regexp_extract_all(request, '[^\x20\x09-\x0D]+') AS words,
        ('0x' || md5(request)[:2])::INTEGER % 64 AS draw,
        if(len(words) > 0 AND draw < 10, draw + 1, 1) AS needed
    FROM support_tickets
    WHERE request IS NOT NULL
    GROUP BY request
)
SELECT request, ticket_count,
    CASE WHEN len(words) = 0 THEN 'rejected' WHEN needed > 8 THEN 'pending' ELSE 'answered' END AS status,
    least(needed, 8) AS attempts, if(needed > 4, 2, 1) AS last_run,
    if(status = 'answered', array_to_string(words[:10], ' '), NULL) AS response
FROM prompts
