, top AS (
    SELECT listing_neighbourhood FROM fact WHERE listing_neighbourhood IS NOT NULL
    GROUP BY 1 ORDER BY avg((30 - availability_30) * price) DESC NULLS LAST, listing_neighbourhood LIMIT 5
)
SELECT listing_id, scrape_id, scraped_date, host_id, listing_neighbourhood, listing_lga_code, price,
    has_availability, availability_30, review_scores_rating, host_is_superhost, month_year,
    property_type, room_type, accommodates
FROM fact WHERE listing_neighbourhood IN (SELECT listing_neighbourhood FROM top)
