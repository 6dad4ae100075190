, listed AS (SELECT lga_code AS code, min(lga_name) AS lga_name FROM codes WHERE lga_code IS NOT NULL GROUP BY 1),
pop AS (SELECT DISTINCT substr(lga_code, 4) AS code FROM census_population),
med AS (SELECT DISTINCT substr(lga_code, 4) AS code FROM census_medians),
allc AS (SELECT code FROM listed UNION SELECT code FROM pop UNION SELECT code FROM med)
SELECT a.code,
    a.code IN (SELECT code FROM listed) AS in_code_list,
    a.code IN (SELECT code FROM pop) AS in_population,
    a.code IN (SELECT code FROM med) AS in_medians,
    (SELECT lga_name FROM listed l WHERE l.code = a.code) AS lga_name
FROM allc a
WHERE NOT (a.code IN (SELECT code FROM listed) AND a.code IN (SELECT code FROM pop) AND a.code IN (SELECT code FROM med))
