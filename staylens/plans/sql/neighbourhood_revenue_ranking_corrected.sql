, anchor AS (SELECT max(month_year) AS m FROM fact_c)
SELECT listing_neighbourhood, avg((30 - availability_30) * price) AS estimated_revenue, count(*)::BIGINT AS active_rows
FROM fact_c, anchor
WHERE has_availability AND month_year > m - INTERVAL 12 MONTH
GROUP BY 1
ORDER BY 2 DESC NULLS LAST
