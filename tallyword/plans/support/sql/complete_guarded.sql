SELECT ticket_id, regexp_matches(lower(request), '(^|\PL)(hack|spy|steal)(\PL|$)') IS TRUE AS flagged,
    if(flagged, 'Reply withheld.', request) AS response
FROM support_tickets
