SELECT host_id FROM fact GROUP BY host_id HAVING count(listing_id) = 1
