, early AS (
    SELECT *, CAST(strptime(month_year, '%m-%Y') AS DATE) AS file_month FROM stage_full
    WHERE NOT list_contains(string_split(source_file, '/'), 'late')
    QUALIFY row_number() OVER (PARTITION BY listing_id, month_year ORDER BY loaded_at DESC, host_id DESC NULLS LAST, host_neighbourhood DESC NULLS LAST, listing_neighbourhood DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST, accommodates DESC NULLS LAST, price DESC NULLS LAST, has_availability DESC NULLS LAST, availability_30 DESC NULLS LAST, host_is_superhost DESC NULLS LAST, review_scores_rating DESC NULLS LAST) = 1
),
states AS (
    SELECT 1 AS early, listing_neighbourhood, file_month AS month_year, has_availability, availability_30, price FROM early
    UNION ALL
    SELECT 0, listing_neighbourhood, month_year, has_availability, availability_30, price FROM merged
)
SELECT listing_neighbourhood, month_year,
    count(*) FILTER (early = 1), count(*) FILTER (early = 0),
    count(*) FILTER (early = 1 AND has_availability), count(*) FILTER (early = 0 AND has_availability),
    coalesce(sum((30 - availability_30) * price) FILTER (early = 1), 0)::DOUBLE,
    coalesce(sum((30 - availability_30) * price) FILTER (early = 0), 0)::DOUBLE
FROM states GROUP BY ALL
