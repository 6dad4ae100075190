SELECT listing_neighbourhood, month_year, room_type, count(*)::BIGINT AS listings,
    count(*) / sum(count(*)) OVER (PARTITION BY listing_neighbourhood, month_year) AS share
FROM merged GROUP BY 1, 2, 3
