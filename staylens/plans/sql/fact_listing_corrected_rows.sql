SELECT
    listing_id, scrape_id, scraped_date, host_id, listing_neighbourhood, listing_lga_code, price,
    has_availability, availability_30, review_scores_rating, host_is_superhost, month_year
FROM fact_c
