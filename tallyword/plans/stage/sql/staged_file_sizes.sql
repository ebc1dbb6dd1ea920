SELECT relative_path, octet_length(content) AS file_size, date_trunc('second', last_modified) AS last_modified
FROM stage_files
WHERE file_size > 0
