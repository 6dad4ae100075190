SELECT
    lga_code,
    median_age_persons::BIGINT AS median_age_persons,
    median_mortgage_repay_monthly::BIGINT AS median_mortgage_repay_monthly,
    median_tot_prsnl_inc_weekly::BIGINT AS median_tot_prsnl_inc_weekly,
    median_rent_weekly::BIGINT AS median_rent_weekly,
    median_tot_fam_inc_weekly::BIGINT AS median_tot_fam_inc_weekly,
    CAST(floor(average_num_psns_per_bedroom::DECIMAL(18, 6) + 0.5) AS BIGINT) AS average_num_psns_per_bedroom,
    median_tot_hhd_inc_weekly::BIGINT AS median_tot_hhd_inc_weekly,
    CAST(floor(average_household_size::DECIMAL(18, 6) + 0.5) AS BIGINT) AS average_household_size
FROM census_medians
