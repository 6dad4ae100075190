, hosts AS (
    SELECT host_id FROM stage WHERE host_id IS NOT NULL AND listing_id IS NOT NULL
    GROUP BY 1 HAVING count(DISTINCT listing_id) = 1
), latest AS (SELECT max(month_year) AS m FROM merged),
rev AS (
    SELECT host_id, listing_neighbourhood, sum((30 - availability_30) * price) AS revenue
    FROM merged, latest
    WHERE host_id IN (SELECT host_id FROM hosts) AND month_year > latest.m - INTERVAL 12 MONTH
    GROUP BY 1, 2
)
SELECT r.host_id, r.listing_neighbourhood, r.revenue, (12 * m.median_mortgage_repay_monthly)::BIGINT AS annual_mortgage,
    r.revenue > 12 * m.median_mortgage_repay_monthly AS revenue_greater_than_mortgage
FROM rev r
LEFT JOIN code_lookup c ON c.name = lower(r.listing_neighbourhood)
LEFT JOIN census_medians m ON m.lga_code = 'LGA' || c.lga_code
