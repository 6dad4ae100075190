, pairs AS (SELECT DISTINCT lower(suburb_name) AS suburb, lower(lga_name) AS district FROM suburbs WHERE suburb_name IS NOT NULL AND lga_name IS NOT NULL)
SELECT suburb, count(*)::BIGINT AS districts, string_agg(district, ' | ' ORDER BY district) AS district_list
FROM pairs GROUP BY 1 HAVING count(*) >= 2
