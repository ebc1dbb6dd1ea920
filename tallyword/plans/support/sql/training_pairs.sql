SELECT DISTINCT ticket_id,
    'Answer the customer. Contact preference: ' || contact_preference || ' ' || ticket_category AS prompt,
    response AS completion
FROM (SELECT *, length(response) - length(replace(response, ' ', '')) AS spaces FROM {{ticket_responses}})
WHERE (contact_preference = 'Text Message' AND spaces <= 25) OR (contact_preference = 'Email' AND spaces > 30)
