, offered AS (SELECT * FROM merged WHERE has_availability AND price > 0),
months AS (
    SELECT o.listing_neighbourhood, o.month_year, count(p.price) AS matched, avg(ln(o.price / p.price)) AS change
    FROM offered o LEFT JOIN offered p ON p.listing_id = o.listing_id AND p.month_year = o.month_year - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT m.listing_neighbourhood, m.month_year, m.matched, exp(m.change),
    100 * (SELECT exp(coalesce(sum(e.change), 0)) FROM months e
           WHERE e.listing_neighbourhood IS NOT DISTINCT FROM m.listing_neighbourhood AND e.month_year <= m.month_year)
FROM months m
