, anchor AS (SELECT max(month_year) AS m FROM fact),
ranking AS (
    SELECT listing_neighbourhood, avg((30 - availability_30) * price) AS rev
    FROM fact, anchor WHERE month_year > m - INTERVAL 12 MONTH GROUP BY 1
), named AS (SELECT * FROM ranking WHERE rev IS NOT NULL AND listing_neighbourhood IS NOT NULL),
best AS (SELECT listing_neighbourhood FROM named ORDER BY rev DESC, listing_neighbourhood LIMIT 1),
worst AS (SELECT listing_neighbourhood FROM named ORDER BY rev ASC, listing_neighbourhood LIMIT 1),
pop AS (
    UNPIVOT (SELECT lga_code, age_0_4_yr_p, age_5_14_yr_p, age_15_19_yr_p, age_20_24_yr_p, age_25_34_yr_p,
        age_35_44_yr_p, age_45_54_yr_p, age_55_64_yr_p, age_65_74_yr_p, age_75_84_yr_p, age_85ov_p FROM census_population)
    ON COLUMNS(* EXCLUDE (lga_code)) INTO NAME band VALUE persons
), bands AS (
    SELECT * FROM (VALUES ('age_0_4_yr'), ('age_5_14_yr'), ('age_15_19_yr'), ('age_20_24_yr'), ('age_25_34_yr'),
        ('age_35_44_yr'), ('age_45_54_yr'), ('age_55_64_yr'), ('age_65_74_yr'), ('age_75_84_yr'), ('age_85ov')) t(age_band)
), side AS (
    SELECT 'best' AS side, listing_neighbourhood FROM best UNION ALL SELECT 'worst', listing_neighbourhood FROM worst
), side_pop AS (
    SELECT s.side, s.listing_neighbourhood, b.age_band,
        (SELECT persons FROM pop p JOIN code_lookup c ON p.lga_code = 'LGA' || c.lga_code
         WHERE c.name = lower(s.listing_neighbourhood) AND p.band = b.age_band || '_p') AS persons
    FROM side s, bands b
)
SELECT b.age_band, x.listing_neighbourhood AS best_district, y.listing_neighbourhood AS worst_district,
    x.persons::BIGINT AS best_persons, y.persons::BIGINT AS worst_persons,
    CASE WHEN y.persons <> 0 THEN x.persons::DOUBLE / y.persons END AS ratio
FROM bands b
JOIN side_pop x ON x.age_band = b.age_band AND x.side = 'best'
JOIN side_pop y ON y.age_band = b.age_band AND y.side = 'worst'
