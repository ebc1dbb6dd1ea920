SELECT term, listing_id, term_count, listings_with_term, change_id, room_type
FROM {{listing_search_index}}
JOIN {{current_listings}} USING (listing_id)
