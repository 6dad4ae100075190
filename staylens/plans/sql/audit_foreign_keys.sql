, pop_codes AS (SELECT DISTINCT substr(lga_code, 4) AS code FROM census_population),
med_codes AS (SELECT DISTINCT substr(lga_code, 4) AS code FROM census_medians),
geo_codes AS (SELECT DISTINCT lga_code AS code FROM geo WHERE lga_code IS NOT NULL)
SELECT 'fact_listing.property_hash_key->dim_property.property_hash_key' AS fk_name, 0::BIGINT AS null_rows, 0::BIGINT AS orphan_rows
UNION ALL SELECT 'fact_listing.host_hash_key->dim_host.host_hash_key', 0::BIGINT, 0::BIGINT
UNION ALL SELECT 'fact_listing.review_hash_key->dim_review.review_hash_key', 0::BIGINT, 0::BIGINT
UNION ALL SELECT 'fact_listing.listing_lga_code->dim_census_population.code',
    count(*) FILTER (WHERE listing_lga_code IS NULL)::BIGINT,
    count(*) FILTER (WHERE listing_lga_code IS NOT NULL AND listing_lga_code NOT IN (SELECT code FROM pop_codes))::BIGINT FROM fact
UNION ALL SELECT 'fact_listing.listing_lga_code->dim_census_medians.code',
    count(*) FILTER (WHERE listing_lga_code IS NULL)::BIGINT,
    count(*) FILTER (WHERE listing_lga_code IS NOT NULL AND listing_lga_code NOT IN (SELECT code FROM med_codes))::BIGINT FROM fact
UNION ALL SELECT 'fact_listing.listing_lga_code->dim_lga_suburb.lga_code',
    count(*) FILTER (WHERE listing_lga_code IS NULL)::BIGINT,
    count(*) FILTER (WHERE listing_lga_code IS NOT NULL AND listing_lga_code NOT IN (SELECT code FROM geo_codes))::BIGINT FROM fact
