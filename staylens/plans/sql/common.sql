-- Shared DuckDB definitions of the staged inputs, the geography and both facts.
-- Each query file continues this WITH clause.
WITH stage_raw AS (
    SELECT
        listing_id::BIGINT AS listing_id,
        scrape_id::DOUBLE AS scrape_id,
        CASE WHEN scraped_date IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE scraped_date END AS scraped_date,
        host_id::BIGINT AS host_id,
        CASE WHEN host_name IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE host_name END AS host_name,
        CASE WHEN host_since IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE host_since END AS host_since,
        CASE WHEN host_is_superhost IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE host_is_superhost END AS host_is_superhost,
        CASE WHEN host_neighbourhood IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE host_neighbourhood END AS host_neighbourhood,
        CASE WHEN listing_neighbourhood IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE listing_neighbourhood END AS listing_neighbourhood,
        CASE WHEN property_type IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE property_type END AS property_type,
        CASE WHEN room_type IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE room_type END AS room_type,
        accommodates::BIGINT AS accommodates,
        price::DOUBLE AS price,
        CASE WHEN has_availability IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE has_availability END AS has_availability,
        availability_30::BIGINT AS availability_30,
        number_of_reviews::DOUBLE AS number_of_reviews,
        review_scores_rating::BIGINT AS review_scores_rating,
        review_scores_accuracy::BIGINT AS review_scores_accuracy,
        review_scores_cleanliness::BIGINT AS review_scores_cleanliness,
        review_scores_checkin::BIGINT AS review_scores_checkin,
        review_scores_communication::BIGINT AS review_scores_communication,
        review_scores_value::BIGINT AS review_scores_value,
        source_file,
        loaded_at
    FROM listing_rows
),
stage_full AS (
    SELECT
        listing_id, scrape_id,
        CAST(scraped_date AS DATE) AS scraped_date,
        host_id, host_name,
        CAST(strptime(host_since, '%d/%m/%Y') AS DATE) AS host_since,
        CASE host_is_superhost WHEN 't' THEN TRUE WHEN 'f' THEN FALSE END AS host_is_superhost,
        host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates, price,
        CASE has_availability WHEN 't' THEN TRUE WHEN 'f' THEN FALSE END AS has_availability,
        availability_30, number_of_reviews, review_scores_rating, review_scores_accuracy,
        review_scores_cleanliness, review_scores_checkin, review_scores_communication, review_scores_value,
        replace(split_part(regexp_extract(source_file, '[^/]+$'), '.', 1), '_', '-') AS month_year,
        source_file, loaded_at
    FROM stage_raw
),
stage AS (
    SELECT * EXCLUDE (source_file, loaded_at) FROM stage_full
),
codes AS (
    SELECT
        CASE WHEN lga_code IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE lga_code END AS lga_code,
        CASE WHEN lga_name IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE lga_name END AS lga_name
    FROM lga_codes
),
suburbs AS (
    SELECT
        CASE WHEN lga_name IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE lga_name END AS lga_name,
        CASE WHEN suburb_name IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE suburb_name END AS suburb_name
    FROM lga_suburbs
),
geo AS (
    SELECT c.lga_code, c.lga_name, s.suburb_name
    FROM codes c FULL JOIN suburbs s ON lower(c.lga_name) = lower(s.lga_name)
),
medians_dim AS (
    SELECT substr(lga_code, 4) AS code, * FROM census_medians
),
fact AS (
    SELECT
        s.listing_id, s.scrape_id, s.scraped_date, s.host_id, s.listing_neighbourhood,
        g.lga_code AS listing_lga_code, s.price, s.has_availability, s.availability_30,
        s.review_scores_rating, s.host_is_superhost,
        CAST(strptime(s.month_year, '%m-%Y') AS DATE) AS month_year,
        s.property_type, s.room_type, s.accommodates, s.host_name, s.host_since, s.host_neighbourhood
    FROM stage s LEFT JOIN geo g ON lower(s.listing_neighbourhood) = lower(g.lga_name)
),
code_lookup AS (
    SELECT lower(lga_name) AS name, min(lga_code) AS lga_code FROM codes WHERE lga_name IS NOT NULL GROUP BY 1
),
fact_c AS (
    SELECT
        s.listing_id, s.scrape_id, s.scraped_date, s.host_id, s.listing_neighbourhood,
        c.lga_code AS listing_lga_code, s.price, s.has_availability, s.availability_30,
        s.review_scores_rating, s.host_is_superhost,
        CAST(strptime(s.month_year, '%m-%Y') AS DATE) AS month_year,
        s.property_type, s.room_type, s.accommodates, s.host_name, s.host_since, s.host_neighbourhood
    FROM stage s LEFT JOIN code_lookup c ON lower(s.listing_neighbourhood) = c.name
),
merged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT
            * EXCLUDE (month_year), CAST(strptime(month_year, '%m-%Y') AS DATE) AS month_year,
            -- Ties on loaded_at go to the greatest remaining columns, NULL lowest.
            row_number() OVER (PARTITION BY listing_id, month_year ORDER BY loaded_at DESC, host_id DESC NULLS LAST, host_neighbourhood DESC NULLS LAST, listing_neighbourhood DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST, accommodates DESC NULLS LAST, price DESC NULLS LAST, has_availability DESC NULLS LAST, availability_30 DESC NULLS LAST, host_is_superhost DESC NULLS LAST, review_scores_rating DESC NULLS LAST, review_scores_accuracy DESC NULLS LAST, review_scores_cleanliness DESC NULLS LAST, review_scores_checkin DESC NULLS LAST, review_scores_communication DESC NULLS LAST, review_scores_value DESC NULLS LAST) AS rn
        FROM stage_full
    ) WHERE rn = 1
)
