WITH histories AS (
    SELECT conv_id, count(*) AS messages, string_agg(role, ',' ORDER BY turn, role, text) AS speakers,
        last(text ORDER BY turn, text) FILTER (role = 'user') AS asked
    FROM conversations
    WHERE text IS NOT NULL AND role IN ('system', 'user', 'assistant')
    GROUP BY conv_id
)
SELECT conv_id, ifnull(messages, 0)::INTEGER AS message_count, ifnull(speakers, '') AS roles,
    array_to_string(regexp_extract_all(asked, '[^ \t\n\v\f\r]+')[:10], ' ') AS reply
FROM (SELECT DISTINCT conv_id FROM conversations)
LEFT JOIN histories USING (conv_id)
