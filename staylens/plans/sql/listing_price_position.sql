, latest AS (
    SELECT * FROM merged WHERE month_year = (SELECT max(month_year) FROM merged) AND has_availability AND price IS NOT NULL
),
compared AS (
    SELECT a.listing_id, a.host_id, a.price, count(*) - 1 AS others, median(b.price) AS median_price,
        count(*) FILTER (b.price < a.price) AS cheaper
    FROM latest a JOIN latest b ON a.listing_neighbourhood IS NOT DISTINCT FROM b.listing_neighbourhood
        AND a.room_type IS NOT DISTINCT FROM b.room_type AND a.accommodates IS NOT DISTINCT FROM b.accommodates
    GROUP BY ALL
)
SELECT listing_id, host_id, price, others, median_price, price / nullif(median_price, 0), cheaper / nullif(others, 0)
FROM compared
