, hosts AS (SELECT host_id FROM fact GROUP BY host_id HAVING count(listing_id) = 1)
SELECT f.host_id, f.listing_neighbourhood
FROM fact f
LEFT JOIN geo g ON lower(g.suburb_name) = lower(f.listing_neighbourhood)
LEFT JOIN census_medians m ON m.lga_code = 'LGA' || g.lga_code
WHERE f.host_id IN (SELECT host_id FROM hosts)
