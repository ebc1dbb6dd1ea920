WITH files AS (
    SELECT relative_path AS file_name, regexp_split_to_array(try(decode(content)), '\r?\n') AS lines
    FROM stage_files
    WHERE relative_path LIKE 'invoices/%' AND octet_length(content) > 0
), cut AS (
    SELECT file_name, place, string_split(line, '|') AS cells,
        if(contains(line, ':'), lower(trim(split_part(line, ':', 1), ' ')), NULL) AS label,
        trim(substr(line, strpos(line, ':') + 1), ' ') AS value,
        len(cells) = 4 AND regexp_full_match(trim(cells[2], ' '), '-?\d+') AS is_item
    FROM (SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM files)
), typed AS (
    SELECT *, nullif(value, '') AS text,
        try_strptime(regexp_extract(value, '^(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})$'), ['%Y-%m-%d', '%m/%d/%Y'])::DATE
            AS day,
        try_cast(regexp_extract(translate(value, '$,', ''), '^-?\d{1,8}\.\d\d$') AS DECIMAL(10, 2)) AS amount,
        try_cast(regexp_extract(translate(trim(cells[4], ' '), '$,', ''), '^-?\d{1,8}\.\d\d$') AS DECIMAL(10, 2))
            AS item_amount
    FROM cut
)
SELECT file_name,
    first(text ORDER BY place) FILTER (label IN ('invoice number', 'invoice no')) AS invoice_number,
    first(text ORDER BY place) FILTER (label IN ('vendor', 'from')) AS vendor_name,
    first(day ORDER BY place) FILTER (label IN ('invoice date', 'date')) AS invoice_date,
    first(day ORDER BY place) FILTER (label = 'due date') AS due_date,
    first(text ORDER BY place) FILTER (label = 'bill to') AS bill_to,
    first(text ORDER BY place) FILTER (label = 'ship to') AS ship_to,
    first(amount ORDER BY place) FILTER (label IN ('total', 'amount due')) AS total_amount,
    (count(*) FILTER (is_item))::INTEGER AS line_count,
    sum(item_amount) FILTER (is_item) AS line_sum
FROM files
LEFT JOIN typed USING (file_name)
GROUP BY file_name
