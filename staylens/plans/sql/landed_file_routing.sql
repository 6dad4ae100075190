SELECT path,
    CASE
        WHEN starts_with(path, 'listings/') AND regexp_full_match(path, '.*[.]csv') THEN 'listings'
        WHEN starts_with(path, 'NSW_LGA/') AND regexp_full_match(path, '.*CODE[.]csv') THEN 'lga_codes'
        WHEN starts_with(path, 'NSW_LGA/') AND regexp_full_match(path, '.*SUBURB[.]csv') THEN 'lga_suburbs'
        WHEN starts_with(path, 'Census_LGA/') AND regexp_full_match(path, '.*G01.*.[.]csv') THEN 'census_population'
        WHEN starts_with(path, 'Census_LGA/') AND regexp_full_match(path, '.*G02.*.[.]csv') THEN 'census_medians'
    END AS input,
    CASE WHEN starts_with(path, 'listings/') AND regexp_full_match(path, '.*[.]csv')
        THEN CAST(strptime(split_part(regexp_extract(path, '[^/]+$'), '.', 1), '%m_%Y') AS DATE) END AS month_year,
    bytes, modified_at
FROM landed_files
