, per_host AS (SELECT host_id, count(listing_id) AS n FROM fact GROUP BY 1),
per_pair AS (SELECT host_id, listing_neighbourhood, count(listing_id) AS n FROM fact GROUP BY 1, 2)
SELECT 'All Distinct Host' AS condition, (SELECT count(DISTINCT host_id) FROM fact)::BIGINT AS value
UNION ALL SELECT 'Distinct Host with more than 1 listing', (SELECT count(*) FROM per_host WHERE n > 1)::BIGINT
UNION ALL SELECT 'Distinct Host with more than 2 listing', (SELECT count(*) FROM per_host WHERE n > 2)::BIGINT
UNION ALL SELECT 'Distinct Host with more than 3 listing', (SELECT count(*) FROM per_host WHERE n > 3)::BIGINT
UNION ALL SELECT 'Number of Listing Neighbourhood when host has more than 1 listing', (SELECT count(*) FROM per_pair WHERE n > 1)::BIGINT
