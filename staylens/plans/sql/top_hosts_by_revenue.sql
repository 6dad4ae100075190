, latest AS (SELECT max(month_year) AS m FROM merged),
g AS (
    SELECT listing_neighbourhood, host_id, sum((30 - availability_30) * price) AS revenue, count(DISTINCT listing_id)::BIGINT AS listings
    FROM merged, latest
    WHERE host_id IS NOT NULL AND listing_neighbourhood IS NOT NULL AND month_year > latest.m - INTERVAL 12 MONTH
    GROUP BY 1, 2 HAVING sum((30 - availability_30) * price) IS NOT NULL
)
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_neighbourhood ORDER BY revenue DESC, host_id)::BIGINT AS position FROM g
) WHERE position <= 10
