, known AS (SELECT DISTINCT lower(lga_name) AS name FROM codes WHERE lga_name IS NOT NULL)
SELECT listing_neighbourhood, count(*)::BIGINT AS rows, count(DISTINCT listing_id)::BIGINT AS listings,
    min(CAST(strptime(month_year, '%m-%Y') AS DATE)) AS first_month, max(CAST(strptime(month_year, '%m-%Y') AS DATE)) AS last_month
FROM stage
WHERE listing_neighbourhood IS NOT NULL AND lower(listing_neighbourhood) NOT IN (SELECT name FROM known)
GROUP BY 1
