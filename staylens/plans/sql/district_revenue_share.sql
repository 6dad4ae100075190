, g AS (
    SELECT listing_neighbourhood, month_year, coalesce(sum((30 - availability_30) * price), 0) AS revenue
    FROM merged GROUP BY 1, 2
)
SELECT listing_neighbourhood, month_year, revenue,
    CASE WHEN sum(revenue) OVER (PARTITION BY month_year) <> 0 THEN revenue / sum(revenue) OVER (PARTITION BY month_year) END AS share,
    rank() OVER (PARTITION BY month_year ORDER BY revenue DESC)::BIGINT AS rank
FROM g
