, act AS (SELECT * FROM merged WHERE has_availability),
multi AS (SELECT host_id, month_year FROM act WHERE host_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT listing_id) >= 2)
SELECT a.listing_neighbourhood, a.month_year, count(*)::BIGINT AS active_listings,
    count(m.host_id)::BIGINT AS multi_host_listings, count(m.host_id) / count(*) AS multi_host_share
FROM act a LEFT JOIN multi m ON m.host_id = a.host_id AND m.month_year = a.month_year
GROUP BY 1, 2
