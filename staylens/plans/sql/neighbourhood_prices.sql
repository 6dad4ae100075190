SELECT
    listing_neighbourhood,
    month_year,
    min(price) AS minimum_price,
    max(price) AS maximum_price,
    quantile_cont(price, 0.5) AS median_price,
    avg(price) AS average_price,
    avg(review_scores_rating) AS avg_review_scores_ratings,
    avg((30 - availability_30) * price) AS avg_estimated_revenue
FROM fact
WHERE has_availability
GROUP BY listing_neighbourhood, month_year
