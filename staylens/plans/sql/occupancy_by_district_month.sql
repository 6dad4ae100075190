SELECT listing_neighbourhood, month_year, count(*)::BIGINT AS listings, sum(30 - availability_30)::BIGINT AS booked_nights,
    (30 * count(*))::BIGINT AS offered_nights, sum(30 - availability_30) / (30.0 * count(*)) AS occupancy
FROM merged WHERE has_availability AND availability_30 IS NOT NULL GROUP BY 1, 2
