, latest AS (SELECT max(month_year) AS m FROM merged),
dc AS (SELECT DISTINCT lga_code, lga_name FROM codes WHERE lga_name IS NOT NULL),
rev AS (
    SELECT d.lga_code, d.lga_name, sum((30 - r.availability_30) * r.price) AS revenue
    FROM merged r, latest JOIN dc d ON lower(d.lga_name) = lower(r.listing_neighbourhood)
    WHERE r.month_year > latest.m - INTERVAL 12 MONTH
    GROUP BY 1, 2
)
SELECT rev.lga_code, rev.lga_name, rev.revenue, p.tot_p_p::BIGINT AS persons,
    CASE WHEN p.tot_p_p <> 0 THEN rev.revenue / p.tot_p_p END AS revenue_per_person
FROM rev LEFT JOIN census_population p ON p.lga_code = 'LGA' || rev.lga_code
