, anchor AS (SELECT max(month_year) AS m FROM fact)
SELECT listing_neighbourhood, avg((30 - availability_30) * price) AS estimated_revenue
FROM fact, anchor
WHERE month_year > m - INTERVAL 12 MONTH
GROUP BY 1
ORDER BY 2 DESC NULLS FIRST
