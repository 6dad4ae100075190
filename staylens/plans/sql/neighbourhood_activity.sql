SELECT
    listing_neighbourhood,
    month_year,
    ((2 * 10000 * 100 * count(*) FILTER (WHERE has_availability) + count(listing_id)) // (2 * count(listing_id))) / 10000.0 AS active_listing_rate,
    count(DISTINCT host_id)::BIGINT AS distinct_host,
    ((2 * 10000 * 100 * count(*) FILTER (WHERE host_is_superhost) + count(listing_id)) // (2 * count(listing_id))) / 10000.0 AS superhost_rate,
    (30 * count(listing_id) - coalesce(sum(availability_30), 0))::BIGINT AS total_number_of_stays
FROM fact
GROUP BY listing_neighbourhood, month_year
