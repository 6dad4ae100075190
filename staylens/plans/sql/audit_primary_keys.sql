, rep AS (
    SELECT 'dim_census_population' AS table_name, 'code' AS key_column, substr(lga_code, 4) AS k FROM census_population
    UNION ALL SELECT 'dim_census_medians', 'code', substr(lga_code, 4) FROM census_medians
    UNION ALL SELECT 'dim_lga_suburb', 'lga_code', lga_code FROM geo
    UNION ALL SELECT 'fact_listing', 'listing_id', listing_id::VARCHAR FROM fact
    UNION ALL SELECT 'dim_review', 'review_hash_key', md5(concat_ws('|', coalesce(number_of_reviews::VARCHAR, '~'), coalesce(review_scores_accuracy::VARCHAR, '~'), coalesce(review_scores_cleanliness::VARCHAR, '~'), coalesce(review_scores_checkin::VARCHAR, '~'), coalesce(review_scores_communication::VARCHAR, '~'), coalesce(review_scores_value::VARCHAR, '~')))
        FROM (SELECT DISTINCT number_of_reviews, review_scores_accuracy, review_scores_cleanliness, review_scores_checkin, review_scores_communication, review_scores_value FROM stage)
    UNION ALL SELECT 'dim_host', 'host_hash_key', md5(concat_ws('|', coalesce(host_name, '~'), coalesce(host_since::VARCHAR, '~'), coalesce(host_neighbourhood, '~')))
        FROM (SELECT DISTINCT host_name, host_since, host_neighbourhood FROM stage)
    UNION ALL SELECT 'dim_property', 'property_hash_key', md5(concat_ws('|', coalesce(property_type, '~'), coalesce(room_type, '~'), coalesce(accommodates::VARCHAR, '~')))
        FROM (SELECT DISTINCT property_type, room_type, accommodates FROM stage)
), per_value AS (
    SELECT table_name, key_column, k, count(*) AS n FROM rep GROUP BY 1, 2, 3
)
SELECT table_name, key_column, sum(n)::BIGINT AS rows,
    coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys,
    count(*) FILTER (WHERE k IS NOT NULL AND n >= 2)::BIGINT AS duplicated_values,
    (sum(n) - coalesce(sum(n) FILTER (WHERE k IS NULL), 0) - count(k))::BIGINT AS surplus_rows
FROM per_value GROUP BY 1, 2
