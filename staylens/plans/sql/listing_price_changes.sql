, rows AS (
    SELECT listing_id, month_year, price,
        lag(price) OVER (PARTITION BY listing_id ORDER BY month_year) AS previous_price,
        lag(month_year) OVER (PARTITION BY listing_id ORDER BY month_year) AS prev_m
    FROM merged
)
SELECT listing_id, month_year, previous_price, price, round(100.0 * (price - previous_price) / previous_price, 2) AS change_pct
FROM rows
WHERE prev_m = month_year - INTERVAL 1 MONTH AND price IS NOT NULL AND previous_price IS NOT NULL AND previous_price > 0
    AND abs(100.0 * (price - previous_price) / previous_price) >= 50
