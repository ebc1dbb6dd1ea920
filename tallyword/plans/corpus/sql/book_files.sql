-- Every non-empty book file with its pages; null if it is not text.
SELECT relative_path AS doc_path, string_split(try(decode(content)), chr(12)) AS pages
FROM stage_files
WHERE relative_path LIKE 'books/%' AND octet_length(content) > 0
