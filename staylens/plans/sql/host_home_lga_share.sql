, r AS (SELECT * FROM stage WHERE host_id IS NOT NULL AND listing_id IS NOT NULL),
q AS (SELECT host_id FROM r GROUP BY 1 HAVING count(DISTINCT listing_id) >= 2),
rq AS (SELECT * FROM r WHERE host_id IN (SELECT host_id FROM q)),
homes AS (
    SELECT DISTINCT rq.host_id, lower(g.lga_name) AS district
    FROM rq JOIN geo g ON lower(g.suburb_name) = lower(rq.host_neighbourhood)
    WHERE g.lga_name IS NOT NULL
), pairs AS (SELECT DISTINCT host_id, listing_id FROM rq),
cls AS (
    SELECT p.host_id, p.listing_id,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM homes h WHERE h.host_id = p.host_id) THEN 'unknown'
            WHEN EXISTS (SELECT 1 FROM rq JOIN homes h ON h.host_id = rq.host_id AND h.district = lower(rq.listing_neighbourhood)
                         WHERE rq.host_id = p.host_id AND rq.listing_id = p.listing_id) THEN 'inside'
            ELSE 'outside'
        END AS home_class
    FROM pairs p
)
SELECT home_class, count(DISTINCT host_id)::BIGINT AS hosts, count(*)::BIGINT AS pairs,
    count(*) / sum(count(*)) OVER () AS share
FROM cls GROUP BY 1
