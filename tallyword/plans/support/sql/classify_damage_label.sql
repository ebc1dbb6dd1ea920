WITH scored AS (
    SELECT call_id, transcript, ['missing price tags', 'washed out color', 'Broken zipper'] AS names,
        list_transform(regexp_extract_all(transcript, '\pL+'), lambda word: lower(word)) AS said,
        list_transform(names, lambda name: len(list_intersect(string_split(lower(name), ' '), said))) AS shared
    FROM call_transcripts
    WHERE transcript IS NOT NULL
)
SELECT call_id, names[list_position(shared, list_max(shared))] AS damage_type_label,
    list_max(shared)::INTEGER AS shared_words
FROM call_transcripts
LEFT JOIN scored USING (call_id)
