"""Column lists of the inputs and of the staged tables, and the declared keys."""

from __future__ import annotations

# Text columns of a delivered listing row, in delivery order. Numeric columns
# arrive typed; text columns may carry null tokens.
LISTING_SOURCE_COLUMNS = [
    "listing_id",
    "scrape_id",
    "scraped_date",
    "host_id",
    "host_name",
    "host_since",
    "host_is_superhost",
    "host_neighbourhood",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
]

# The staged listing table: the 22 source columns typed, then the file month.
STAGED_LISTING_TYPES = [
    ("listing_id", "bigint"),
    ("scrape_id", "double"),
    ("scraped_date", "date"),
    ("host_id", "bigint"),
    ("host_name", "string"),
    ("host_since", "date"),
    ("host_is_superhost", "boolean"),
    ("host_neighbourhood", "string"),
    ("listing_neighbourhood", "string"),
    ("property_type", "string"),
    ("room_type", "string"),
    ("accommodates", "bigint"),
    ("price", "double"),
    ("has_availability", "boolean"),
    ("availability_30", "bigint"),
    ("number_of_reviews", "double"),
    ("review_scores_rating", "bigint"),
    ("review_scores_accuracy", "bigint"),
    ("review_scores_cleanliness", "bigint"),
    ("review_scores_checkin", "bigint"),
    ("review_scores_communication", "bigint"),
    ("review_scores_value", "bigint"),
    ("month_year", "string"),
]

REVIEW_ATTRIBUTES = [
    "number_of_reviews",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
]
HOST_ATTRIBUTES = ["host_name", "host_since", "host_neighbourhood"]
PROPERTY_ATTRIBUTES = ["property_type", "room_type", "accommodates"]

FACT_COLUMNS = [
    "listing_id",
    "scrape_id",
    "scraped_date",
    "host_id",
    "listing_neighbourhood",
    "listing_lga_code",
    "price",
    "has_availability",
    "availability_30",
    "review_scores_rating",
    "host_is_superhost",
    "month_year",
    "property_hash_key",
    "host_hash_key",
    "review_hash_key",
]

# Census person-count stems, in file order. Each stem has a males, females and
# persons column with the suffixes _m, _f and _p.
CENSUS_STEMS = [
    "tot_p",
    "age_0_4_yr",
    "age_5_14_yr",
    "age_15_19_yr",
    "age_20_24_yr",
    "age_25_34_yr",
    "age_35_44_yr",
    "age_45_54_yr",
    "age_55_64_yr",
    "age_65_74_yr",
    "age_75_84_yr",
    "age_85ov",
    "counted_census_night_home",
    "count_census_nt_ewhere_aust",
    "indigenous_psns_aboriginal",
    "indig_psns_torres_strait_is",
    "indig_bth_abor_torres_st_is",
    "indigenous_p_tot",
    "birthplace_australia",
    "birthplace_elsewhere",
    "lang_spoken_home_eng_only",
    "lang_spoken_home_oth_lang",
    "australian_citizen",
    "age_psns_att_educ_inst_0_4",
    "age_psns_att_educ_inst_5_14",
    "age_psns_att_edu_inst_15_19",
    "age_psns_att_edu_inst_20_24",
    "age_psns_att_edu_inst_25_ov",
    "high_yr_schl_comp_yr_12_eq",
    "high_yr_schl_comp_yr_11_eq",
    "high_yr_schl_comp_yr_10_eq",
    "high_yr_schl_comp_yr_9_eq",
    "high_yr_schl_comp_yr_8_belw",
    "high_yr_schl_comp_d_n_g_sch",
    "count_psns_occ_priv_dwgs",
    "count_persons_other_dwgs",
]
CENSUS_POPULATION_COLUMNS = ["lga_code"] + [
    f"{stem}_{sex}" for stem in CENSUS_STEMS for sex in ("m", "f", "p")
]
AGE_BANDS = CENSUS_STEMS[1:12]

CENSUS_MEDIAN_COLUMNS = [
    "lga_code",
    "median_age_persons",
    "median_mortgage_repay_monthly",
    "median_tot_prsnl_inc_weekly",
    "median_rent_weekly",
    "median_tot_fam_inc_weekly",
    "average_num_psns_per_bedroom",
    "median_tot_hhd_inc_weekly",
    "average_household_size",
]
CENSUS_AVERAGE_COLUMNS = ["average_num_psns_per_bedroom", "average_household_size"]

# Declared primary keys (table, column) and foreign keys of the fact.
PRIMARY_KEYS = [
    ("dim_census_population", "code"),
    ("dim_census_medians", "code"),
    ("dim_review", "review_hash_key"),
    ("dim_host", "host_hash_key"),
    ("dim_property", "property_hash_key"),
    ("dim_lga_suburb", "lga_code"),
    ("fact_listing", "listing_id"),
]
FOREIGN_KEYS = [
    ("property_hash_key", "dim_property", "property_hash_key"),
    ("host_hash_key", "dim_host", "host_hash_key"),
    ("review_hash_key", "dim_review", "review_hash_key"),
    ("listing_lga_code", "dim_census_population", "code"),
    ("listing_lga_code", "dim_census_medians", "code"),
    ("listing_lga_code", "dim_lga_suburb", "lga_code"),
]
