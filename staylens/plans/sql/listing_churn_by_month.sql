, rows AS (
    SELECT listing_id, listing_neighbourhood, month_year,
        lag(month_year) OVER (PARTITION BY listing_id ORDER BY month_year) AS prev_m,
        lead(month_year) OVER (PARTITION BY listing_id ORDER BY month_year) AS next_m
    FROM merged
), last_m AS (SELECT max(month_year) AS m FROM merged),
events AS (
    SELECT listing_neighbourhood, month_year,
        (prev_m IS NULL)::INT AS new_listings,
        coalesce(prev_m = month_year - INTERVAL 1 MONTH, FALSE)::INT AS continuing,
        coalesce(prev_m < month_year - INTERVAL 1 MONTH, FALSE)::INT AS "returning",
        0 AS gone
    FROM rows
    UNION ALL
    SELECT listing_neighbourhood, CAST(month_year + INTERVAL 1 MONTH AS DATE), 0, 0, 0, 1
    FROM rows, last_m
    WHERE (next_m IS NULL OR next_m > month_year + INTERVAL 1 MONTH) AND month_year + INTERVAL 1 MONTH <= last_m.m
)
SELECT listing_neighbourhood, month_year, sum(new_listings)::BIGINT AS new_listings, sum(continuing)::BIGINT AS continuing,
    sum("returning")::BIGINT AS "returning", sum(gone)::BIGINT AS gone
FROM events GROUP BY 1, 2
HAVING sum(new_listings) + sum(continuing) + sum("returning") + sum(gone) > 0
