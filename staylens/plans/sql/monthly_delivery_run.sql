, delivered AS (
    SELECT * EXCLUDE (month_year), CAST(strptime(month_year, '%m-%Y') AS DATE) AS month_year,
        CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS delivery
    FROM stage_full
),
clean AS (
    SELECT DISTINCT * FROM delivered
    WHERE lower(listing_neighbourhood) IN (SELECT lower(lga_name) FROM codes WHERE lga_name IS NOT NULL)
        AND has_availability IS NOT NULL AND availability_30 BETWEEN 0 AND 30 AND price >= 0 AND host_id IS NOT NULL
),
touched AS (
    SELECT DISTINCT delivery, listing_id, month_year,
        delivery > min(delivery) OVER (PARTITION BY listing_id, month_year) AS again
    FROM clean
)
SELECT d.delivery, count(*), count(*) - (SELECT count(*) FROM clean c WHERE c.delivery = d.delivery),
    (SELECT count(*) FROM touched t WHERE t.delivery = d.delivery AND NOT again),
    (SELECT count(*) FROM touched t WHERE t.delivery = d.delivery AND again),
    (SELECT count(DISTINCT month_year) FROM touched t WHERE t.delivery = d.delivery)
FROM delivered d GROUP BY d.delivery
