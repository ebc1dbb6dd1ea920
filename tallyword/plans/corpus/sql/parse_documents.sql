SELECT doc_path, pages IS NOT NULL AS parsed_ok, len(pages)::INTEGER AS page_count, pages[1] AS first_page,
    length(array_to_string(pages, '')) AS total_characters, if(parsed_ok, 'content,index', NULL) AS page_keys
FROM {{book_files}}
