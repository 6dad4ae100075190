SELECT room_type, month_year, count(*)::BIGINT AS listings,
    quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75
FROM merged WHERE has_availability AND price IS NOT NULL GROUP BY 1, 2
