SELECT headers.*, last_modified
FROM {{invoice_headers}} headers
JOIN stage_files ON relative_path = file_name
