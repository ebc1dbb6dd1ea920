WITH scored AS (
    SELECT *, ['Roaming fees', 'Slow data speed', 'Lost phone', 'Add new line', 'Closing account'] AS names,
        list_transform(regexp_extract_all(request, '\pL+'), lambda word: lower(word)) AS said,
        list_transform(names, lambda name: len(list_intersect(string_split(lower(name), ' '), said))) AS shared
    FROM support_tickets
)
SELECT ticket_id, if(request IS NULL, NULL, names[list_position(shared, list_max(shared))]) AS ticket_category,
    contact_preference, trim(request || ticket_category || contact_preference, chr(10)) AS response
FROM scored
