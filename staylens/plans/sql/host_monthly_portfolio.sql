SELECT host_id, month_year, count(*)::BIGINT AS listings, count(*) FILTER (WHERE has_availability)::BIGINT AS active_listings,
    count(DISTINCT lower(listing_neighbourhood))::BIGINT AS districts,
    sum((30 - availability_30) * price) AS total_estimated_revenue,
    bool_or(host_is_superhost) AS superhost
FROM merged WHERE host_id IS NOT NULL GROUP BY 1, 2
