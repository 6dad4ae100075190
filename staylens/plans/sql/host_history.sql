, current_rows AS (
    SELECT * EXCLUDE (month_year), CAST(strptime(month_year, '%m-%Y') AS DATE) AS month_year FROM stage_full
    -- Ties on loaded_at go to the greatest remaining columns.
    QUALIFY row_number() OVER (PARTITION BY listing_id, month_year ORDER BY loaded_at DESC, host_id DESC NULLS LAST, host_neighbourhood DESC NULLS LAST, listing_neighbourhood DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST, accommodates DESC NULLS LAST, price DESC NULLS LAST, has_availability DESC NULLS LAST, availability_30 DESC NULLS LAST, host_is_superhost DESC NULLS LAST, review_scores_rating DESC NULLS LAST, host_name DESC NULLS LAST) = 1
)
, host_name_counts AS (
    SELECT host_id, month_year, host_name AS value, count(*) AS n FROM current_rows WHERE host_name IS NOT NULL GROUP BY ALL
)
, host_neighbourhood_counts AS (
    SELECT host_id, month_year, host_neighbourhood AS value, count(*) AS n FROM current_rows WHERE host_neighbourhood IS NOT NULL GROUP BY ALL
)
, host_is_superhost_counts AS (
    SELECT host_id, month_year, host_is_superhost AS value, count(*) AS n FROM current_rows WHERE host_is_superhost IS NOT NULL GROUP BY ALL
)
, known AS (
    SELECT m.host_id, m.month_year,
        (SELECT value FROM host_name_counts c WHERE c.host_id = m.host_id AND c.month_year <= m.month_year ORDER BY c.month_year DESC, n DESC, value LIMIT 1) AS host_name,
        (SELECT value FROM host_neighbourhood_counts c WHERE c.host_id = m.host_id AND c.month_year <= m.month_year ORDER BY c.month_year DESC, n DESC, value LIMIT 1) AS host_neighbourhood,
        (SELECT value FROM host_is_superhost_counts c WHERE c.host_id = m.host_id AND c.month_year <= m.month_year ORDER BY c.month_year DESC, n DESC, value LIMIT 1) AS host_is_superhost
    FROM (SELECT DISTINCT host_id, month_year FROM current_rows WHERE host_id IS NOT NULL) m
),
starts AS (
    SELECT * FROM known
    WINDOW w AS (PARTITION BY host_id ORDER BY month_year)
    QUALIFY row_number() OVER w = 1
        OR host_name IS DISTINCT FROM lag(host_name) OVER w
        OR host_neighbourhood IS DISTINCT FROM lag(host_neighbourhood) OVER w
        OR host_is_superhost IS DISTINCT FROM lag(host_is_superhost) OVER w
)
SELECT host_id, month_year, lead(month_year) OVER (PARTITION BY host_id ORDER BY month_year),
    host_name, host_neighbourhood, host_is_superhost
FROM starts
