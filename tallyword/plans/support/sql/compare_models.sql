WITH asked AS (
    SELECT *, regexp_extract_all(request, '[^ \t\n\v\f\r]+') AS said,
        unnest(['small', 'large', 'tuned']) AS model, unnest([12, 100, 32]) AS allowed
    FROM support_tickets
)
SELECT ticket_id, contact_preference, model, array_to_string(said[:allowed], ' ') AS response,
    (CASE contact_preference WHEN 'Text Message' THEN len(said[:allowed]) <= 26
        WHEN 'Email' THEN len(said[:allowed]) > 31 END) IS TRUE AS fits_channel
FROM asked
