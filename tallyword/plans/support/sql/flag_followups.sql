SELECT call_id,
    CASE WHEN regexp_matches(lower(transcript), 'tomorrow|stays open') THEN 'YES'
        WHEN lower(transcript) LIKE '%done%' THEN 'No'
        WHEN transcript IS NOT NULL THEN 'Maybe' END AS reply,
    CASE reply WHEN 'YES' THEN true WHEN 'No' THEN false END AS followup_needed
FROM call_transcripts
