, rows AS (SELECT *, CAST(strptime(month_year, '%m-%Y') AS DATE) AS month_date FROM stage_full),
versions AS (
    SELECT listing_id, month_date, count(*) AS versions FROM (
        SELECT DISTINCT listing_id, month_date, scrape_id, scraped_date, host_id, host_name, host_since, host_is_superhost,
            host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates, price, has_availability,
            availability_30, number_of_reviews, review_scores_rating, review_scores_accuracy, review_scores_cleanliness,
            review_scores_checkin, review_scores_communication, review_scores_value
        FROM rows
    ) GROUP BY 1, 2
)
SELECT r.listing_id, r.month_date AS month_year, v.versions::BIGINT AS versions, count(*)::BIGINT AS deliveries,
    min(r.loaded_at) AS first_loaded_at, max(r.loaded_at) AS last_loaded_at,
    count(DISTINCT r.price) >= 2 AS price_changed
FROM rows r JOIN versions v ON v.listing_id = r.listing_id AND v.month_date = r.month_date
WHERE v.versions >= 2
GROUP BY r.listing_id, r.month_date, v.versions
