, top AS (
    SELECT listing_neighbourhood FROM fact WHERE listing_neighbourhood IS NOT NULL
    GROUP BY 1 ORDER BY avg((30 - availability_30) * price) DESC NULLS LAST, listing_neighbourhood LIMIT 5
), stats AS (
    SELECT listing_neighbourhood, property_type, room_type, accommodates, max(30 - availability_30) AS highest_stay
    FROM fact WHERE listing_neighbourhood IN (SELECT listing_neighbourhood FROM top)
    GROUP BY 1, 2, 3, 4
)
SELECT s.*, (1 + (SELECT count(*) FROM stats t WHERE t.listing_neighbourhood = s.listing_neighbourhood
    AND ((t.highest_stay IS NULL AND s.highest_stay IS NOT NULL) OR t.highest_stay > s.highest_stay)))::BIGINT AS rk
FROM stats s
