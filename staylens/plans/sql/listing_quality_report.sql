, known AS (SELECT DISTINCT lower(lga_name) AS name FROM codes WHERE lga_name IS NOT NULL),
rows AS (
    SELECT s.*, CAST(strptime(s.month_year, '%m-%Y') AS DATE) AS month_date,
        (s.listing_neighbourhood IS NULL OR lower(s.listing_neighbourhood) NOT IN (SELECT name FROM known)) AS unknown_district
    FROM stage_full s
), distinct_rows AS (
    SELECT DISTINCT * FROM rows
), sup AS (
    SELECT count(*) AS n FROM distinct_rows d
    WHERE loaded_at < (SELECT max(loaded_at) FROM rows r WHERE r.listing_id = d.listing_id AND r.month_date = d.month_date)
)
SELECT 'unknown_district' AS rule, count(*) FILTER (WHERE unknown_district)::BIGINT AS rows FROM rows
UNION ALL SELECT 'flag_missing', count(*) FILTER (WHERE has_availability IS NULL)::BIGINT FROM rows
UNION ALL SELECT 'availability_out_of_range', count(*) FILTER (WHERE availability_30 IS NULL OR availability_30 < 0 OR availability_30 > 30)::BIGINT FROM rows
UNION ALL SELECT 'price_missing_or_negative', count(*) FILTER (WHERE price IS NULL OR price < 0)::BIGINT FROM rows
UNION ALL SELECT 'host_missing', count(*) FILTER (WHERE host_id IS NULL)::BIGINT FROM rows
UNION ALL SELECT 'repeated_row', ((SELECT count(*) FROM rows) - (SELECT count(*) FROM distinct_rows))::BIGINT
UNION ALL SELECT 'superseded', (SELECT n FROM sup)::BIGINT
