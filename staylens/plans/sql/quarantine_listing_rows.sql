, known AS (SELECT DISTINCT lower(lga_name) AS name FROM codes WHERE lga_name IS NOT NULL),
rows AS (
    SELECT s.*, CAST(strptime(s.month_year, '%m-%Y') AS DATE) AS month_date,
        row_number() OVER (PARTITION BY listing_id, scrape_id, scraped_date, host_id, host_name, host_since, host_is_superhost, host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates, price, has_availability, availability_30, number_of_reviews, review_scores_rating, review_scores_accuracy, review_scores_cleanliness, review_scores_checkin, review_scores_communication, review_scores_value, month_year, source_file, loaded_at) AS copy_no
    FROM stage_full s
)
SELECT listing_id, month_date AS month_year, source_file, loaded_at, 'unknown_district' AS rule FROM rows
WHERE listing_neighbourhood IS NULL OR lower(listing_neighbourhood) NOT IN (SELECT name FROM known)
UNION ALL SELECT listing_id, month_date, source_file, loaded_at, 'flag_missing' FROM rows WHERE has_availability IS NULL
UNION ALL SELECT listing_id, month_date, source_file, loaded_at, 'availability_out_of_range' FROM rows WHERE availability_30 IS NULL OR availability_30 < 0 OR availability_30 > 30
UNION ALL SELECT listing_id, month_date, source_file, loaded_at, 'price_missing_or_negative' FROM rows WHERE price IS NULL OR price < 0
UNION ALL SELECT listing_id, month_date, source_file, loaded_at, 'host_missing' FROM rows WHERE host_id IS NULL
UNION ALL SELECT listing_id, month_date, source_file, loaded_at, 'repeated_row' FROM rows WHERE copy_no > 1
