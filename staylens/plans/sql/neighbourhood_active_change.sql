, counts AS (
    SELECT listing_neighbourhood, month_year, count(*) AS n
    FROM fact WHERE has_availability
    GROUP BY 1, 2
), lagged AS (
    SELECT *, lag(n) OVER (PARTITION BY listing_neighbourhood ORDER BY month_year) AS p FROM counts
)
SELECT
    listing_neighbourhood,
    month_year,
    sign(n - p) * ((2 * 100 * abs(100 * (n - p)) + p) // (2 * p)) / 100.0 AS percentage_change_for_active_listing
FROM lagged
