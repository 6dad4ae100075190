, latest AS (SELECT max(month_year) AS m FROM merged),
dc AS (SELECT DISTINCT lga_code, lga_name FROM codes WHERE lga_name IS NOT NULL),
rev AS (
    SELECT d.lga_code, d.lga_name, count(*)::BIGINT AS active_rows, avg((30 - r.availability_30) * r.price) AS mean_monthly_revenue
    FROM merged r, latest JOIN dc d ON lower(d.lga_name) = lower(r.listing_neighbourhood)
    WHERE r.has_availability AND r.month_year > latest.m - INTERVAL 12 MONTH
    GROUP BY 1, 2
)
SELECT rev.*, m.median_rent_weekly * 52 / 12 AS monthly_rent,
    CASE WHEN m.median_rent_weekly <> 0 THEN rev.mean_monthly_revenue / (m.median_rent_weekly * 52 / 12) END AS revenue_to_rent
FROM rev LEFT JOIN census_medians m ON m.lga_code = 'LGA' || rev.lga_code
