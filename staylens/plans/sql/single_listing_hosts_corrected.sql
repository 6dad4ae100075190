SELECT host_id, min(listing_id) AS listing_id, count(DISTINCT month_year)::BIGINT AS months
FROM stage WHERE host_id IS NOT NULL AND listing_id IS NOT NULL
GROUP BY host_id HAVING count(DISTINCT listing_id) = 1
