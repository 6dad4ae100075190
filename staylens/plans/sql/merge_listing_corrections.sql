SELECT listing_id, month_year, host_id, host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates,
    price, has_availability, availability_30, host_is_superhost, review_scores_rating, loaded_at
FROM merged
