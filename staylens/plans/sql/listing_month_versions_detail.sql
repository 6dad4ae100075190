, versions AS (
    SELECT listing_id, CAST(strptime(month_year, '%m-%Y') AS DATE) AS month_year, scrape_id, scraped_date, host_id, host_name, host_since, host_is_superhost, host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates, price, has_availability, availability_30, number_of_reviews, review_scores_rating, review_scores_accuracy, review_scores_cleanliness, review_scores_checkin, review_scores_communication, review_scores_value,
        min(loaded_at) AS first_at, max(loaded_at) AS last_at, count(*) AS deliveries
    FROM stage_full GROUP BY ALL
),
numbered AS (
    SELECT *, rank() OVER (PARTITION BY listing_id, month_year ORDER BY first_at) AS version,
        last_at = max(last_at) OVER (PARTITION BY listing_id, month_year) AS is_current
    FROM versions QUALIFY count(*) OVER (PARTITION BY listing_id, month_year) > 1
),
preceded AS (
    SELECT *, max(version) OVER (PARTITION BY listing_id, month_year ORDER BY version RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
    FROM numbered
),
pairs AS (
    SELECT v.*, CASE WHEN max(v.version) = 1 THEN '' ELSE concat_ws(',', CASE WHEN bool_or(v.scrape_id IS DISTINCT FROM p.scrape_id) THEN 'scrape_id' END,
        CASE WHEN bool_or(v.scraped_date IS DISTINCT FROM p.scraped_date) THEN 'scraped_date' END,
        CASE WHEN bool_or(v.host_id IS DISTINCT FROM p.host_id) THEN 'host_id' END,
        CASE WHEN bool_or(v.host_name IS DISTINCT FROM p.host_name) THEN 'host_name' END,
        CASE WHEN bool_or(v.host_since IS DISTINCT FROM p.host_since) THEN 'host_since' END,
        CASE WHEN bool_or(v.host_is_superhost IS DISTINCT FROM p.host_is_superhost) THEN 'host_is_superhost' END,
        CASE WHEN bool_or(v.host_neighbourhood IS DISTINCT FROM p.host_neighbourhood) THEN 'host_neighbourhood' END,
        CASE WHEN bool_or(v.listing_neighbourhood IS DISTINCT FROM p.listing_neighbourhood) THEN 'listing_neighbourhood' END,
        CASE WHEN bool_or(v.property_type IS DISTINCT FROM p.property_type) THEN 'property_type' END,
        CASE WHEN bool_or(v.room_type IS DISTINCT FROM p.room_type) THEN 'room_type' END,
        CASE WHEN bool_or(v.accommodates IS DISTINCT FROM p.accommodates) THEN 'accommodates' END,
        CASE WHEN bool_or(v.price IS DISTINCT FROM p.price) THEN 'price' END,
        CASE WHEN bool_or(v.has_availability IS DISTINCT FROM p.has_availability) THEN 'has_availability' END,
        CASE WHEN bool_or(v.availability_30 IS DISTINCT FROM p.availability_30) THEN 'availability_30' END,
        CASE WHEN bool_or(v.number_of_reviews IS DISTINCT FROM p.number_of_reviews) THEN 'number_of_reviews' END,
        CASE WHEN bool_or(v.review_scores_rating IS DISTINCT FROM p.review_scores_rating) THEN 'review_scores_rating' END,
        CASE WHEN bool_or(v.review_scores_accuracy IS DISTINCT FROM p.review_scores_accuracy) THEN 'review_scores_accuracy' END,
        CASE WHEN bool_or(v.review_scores_cleanliness IS DISTINCT FROM p.review_scores_cleanliness) THEN 'review_scores_cleanliness' END,
        CASE WHEN bool_or(v.review_scores_checkin IS DISTINCT FROM p.review_scores_checkin) THEN 'review_scores_checkin' END,
        CASE WHEN bool_or(v.review_scores_communication IS DISTINCT FROM p.review_scores_communication) THEN 'review_scores_communication' END,
        CASE WHEN bool_or(v.review_scores_value IS DISTINCT FROM p.review_scores_value) THEN 'review_scores_value' END) END AS changed
    FROM preceded v LEFT JOIN numbered p
        ON p.listing_id = v.listing_id AND p.month_year = v.month_year AND p.version = v.previous
    GROUP BY ALL
)
SELECT listing_id, month_year, version, first_at, last_at, deliveries, is_current,
    CASE WHEN changed = '' THEN []::VARCHAR[] ELSE string_split(changed, ',') END, scrape_id, scraped_date, host_id, host_name, host_since, host_is_superhost, host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates, price, has_availability, availability_30, number_of_reviews, review_scores_rating, review_scores_accuracy, review_scores_cleanliness, review_scores_checkin, review_scores_communication, review_scores_value
FROM pairs
