SELECT listing_neighbourhood, month_year, count(review_scores_rating)::BIGINT AS reviewed_listings,
    avg(review_scores_rating) AS mean_rating, avg(review_scores_accuracy) AS mean_accuracy,
    avg(review_scores_cleanliness) AS mean_cleanliness, avg(review_scores_checkin) AS mean_checkin,
    avg(review_scores_communication) AS mean_communication, avg(review_scores_value) AS mean_value
FROM merged GROUP BY 1, 2
