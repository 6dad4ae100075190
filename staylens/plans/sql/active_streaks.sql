, latest AS (SELECT max(month_year) AS m FROM merged),
act AS (
    SELECT listing_id, month_year,
        (year(month_year) * 12 + month(month_year)) - row_number() OVER (PARTITION BY listing_id ORDER BY month_year) AS grp
    FROM merged WHERE has_availability
), runs AS (
    SELECT listing_id, grp, min(month_year) AS start, max(month_year) AS stop, count(*) AS len FROM act GROUP BY 1, 2
), best AS (
    SELECT listing_id, len, start FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY len DESC, start) AS rn FROM runs
    ) WHERE rn = 1
), cur AS (
    SELECT listing_id, len FROM runs, latest WHERE stop = latest.m
)
SELECT l.listing_id, coalesce(b.len, 0)::BIGINT AS longest_streak, b.start AS streak_start, coalesce(c.len, 0)::BIGINT AS current_streak
FROM (SELECT DISTINCT listing_id FROM merged) l
LEFT JOIN best b ON b.listing_id = l.listing_id
LEFT JOIN cur c ON c.listing_id = l.listing_id
