SELECT *
FROM (
    SELECT doc_path, (generate_subscripts(pages, 1) - 1)::INTEGER AS page_num, unnest(pages) AS chunk_text
    FROM {{book_files}}
)
WHERE chunk_text <> ''
