SELECT listing_id, min(month_year) AS first_month, max(month_year) AS last_month, count(*)::BIGINT AS months,
    count(*) FILTER (WHERE has_availability)::BIGINT AS active_months,
    ((year(max(month_year)) * 12 + month(max(month_year))) - (year(min(month_year)) * 12 + month(min(month_year))) + 1 - count(*))::BIGINT AS gap_months,
    arg_max({'p': price, 'h': host_id}, month_year).p AS last_price,
    arg_max({'p': price, 'h': host_id}, month_year).h AS host_id
FROM merged GROUP BY 1
