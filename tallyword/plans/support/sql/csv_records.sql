-- The fields of every record in the staged CSV files. Cut at its quotes, a file alternates between text outside
-- and inside them; commas and line ends outside become the ASCII unit and record separators.
WITH marked AS (
    SELECT relative_path, array_to_string(list_transform(
        string_split(try(decode(content)), '"'),
        lambda part, place: if(place % 2 = 1, regexp_replace(replace(part, ',', chr(31)), '\r?\n', chr(30), 'g'), part)
    ), '"') AS text, last_modified
    FROM stage_files
    WHERE relative_path LIKE '%.csv'
), records AS (
    SELECT *, unnest(list_filter(string_split(text, chr(30)), lambda line: line <> '')[2:]) AS record FROM marked
)
SELECT relative_path AS source_file, last_modified, list_transform(
    string_split(record, chr(31)),
    lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
) AS f
FROM records
