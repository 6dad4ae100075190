"""Runnable queries: each function takes a SparkSession and a data folder and returns a DataFrame.

A data folder holds the input tables described in ``staylens.sources.tables``.
These functions only wire inputs to the plans; all logic lives in
``staylens.plans``.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import file_month
from staylens.plans import (
    analyses,
    audits,
    bookings,
    deliveries,
    erasure,
    history,
    market,
    models,
    patterns,
    pipeline,
    quality,
    staging,
    star,
    summaries,
)
from staylens.schemas import PROPERTY_ATTRIBUTES
from staylens.sources import catalog, files
from staylens.sources.tables import Inputs

PROPERTY_COLUMNS = tuple(PROPERTY_ATTRIBUTES)
REFRESH_PREFIX = "staylens_"

# Building blocks -------------------------------------------------------------


def _stage(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_listings(Inputs(spark, root).listing_rows)


def _geo(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return star.dim_lga_suburb(staging.stage_lga_codes(t.lga_codes), staging.stage_lga_suburbs(t.lga_suburbs))


def _codes(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_lga_codes(Inputs(spark, root).lga_codes)


def _medians_dim(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_census_medians(staging.stage_census_medians(Inputs(spark, root).census_medians))


def _population_dim(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_census_population(
        staging.stage_census_population(Inputs(spark, root).census_population)
    )


def _fact(spark: SparkSession, root: str, extra: tuple = ()) -> DataFrame:
    """The suburb-repeated fact in weighted form (see ``star.fact_listing_weighted``)."""
    return star.fact_listing_weighted(_stage(spark, root), _geo(spark, root), extra)


def _fact_corrected(spark: SparkSession, root: str, extra: tuple = ()) -> DataFrame:
    return star.fact_listing_corrected(_stage(spark, root), _codes(spark, root), extra)


# Staging and star schema -----------------------------------------------------


def stage_listings(spark: SparkSession, root: str) -> DataFrame:
    """Stores the staged rows by month and returns them."""
    path = os.path.join(catalog.new_work_dir(spark, "staged"), "stage_listings")
    return catalog.store(pipeline.by_month(_stage(spark, root)), path, ["month_year"])


def stage_lga_codes(spark: SparkSession, root: str) -> DataFrame:
    return _codes(spark, root)


def stage_lga_suburbs(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_lga_suburbs(Inputs(spark, root).lga_suburbs)


def stage_census_medians(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_census_medians(Inputs(spark, root).census_medians)


def stage_census_population(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_census_population(Inputs(spark, root).census_population)


def dim_lga_suburb(spark: SparkSession, root: str) -> DataFrame:
    return _geo(spark, root)


def dim_census_medians(spark: SparkSession, root: str) -> DataFrame:
    return _medians_dim(spark, root)


def dim_census_population(spark: SparkSession, root: str) -> DataFrame:
    return _population_dim(spark, root)


def dim_review(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_review(_stage(spark, root))


def dim_host(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_host(_stage(spark, root))


def dim_property(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_property(_stage(spark, root))


def fact_listing(spark: SparkSession, root: str) -> DataFrame:
    """Stores the fact by month and returns it."""
    path = os.path.join(catalog.new_work_dir(spark, "fact"), "fact_listing")
    fact = star.repeat_by_suburb(pipeline.by_month(star.keyed_listings(_stage(spark, root))), _geo(spark, root))
    return catalog.store(fact, path, ["month_year"])


def fact_listing_corrected(spark: SparkSession, root: str) -> DataFrame:
    return _fact_corrected(spark, root)


def _refresh_root(spark: SparkSession) -> str:
    """The folder that every job publishes to, so that it replaces what the last one left."""
    return pipeline.warehouse_root(os.path.join(catalog.shared_dir(spark), "staylens"))


def _published(spark: SparkSession, mart: DataFrame, name: str) -> DataFrame:
    return pipeline.publish_mart(mart, name, _refresh_root(spark), REFRESH_PREFIX)


# District marts ----------------------------------------------------------------


# Property marts ----------------------------------------------------------------


# Host mart -----------------------------------------------------------------------


# Analyses ------------------------------------------------------------------------


def latest_month(spark: SparkSession, root: str) -> DataFrame:
    return analyses.latest_month(_stage_months(spark, root))


def _stage_months(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).listing_rows.select(file_month("source_file").alias("month_year"))


def neighbourhood_revenue_ranking(spark: SparkSession, root: str, anchor: date | None = None) -> DataFrame:
    return analyses.neighbourhood_revenue_ranking(_fact(spark, root), anchor)


def neighbourhood_revenue_ranking_corrected(spark: SparkSession, root: str, anchor: date | None = None) -> DataFrame:
    return analyses.neighbourhood_revenue_ranking_corrected(_fact_corrected(spark, root), anchor)


def best_listing_type(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return analyses.best_listing_type(_fact(spark, root, extra=PROPERTY_COLUMNS), k)


def best_listing_type_corrected(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return analyses.best_listing_type_corrected(_fact_corrected(spark, root, extra=PROPERTY_COLUMNS), k)


def listing_type_stay_ranking(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return analyses.listing_type_stay_ranking(_fact(spark, root, extra=PROPERTY_COLUMNS), k)


def top_neighbourhood_listings(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return analyses.top_neighbourhood_listings(_fact(spark, root, extra=PROPERTY_COLUMNS), k)


def host_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    return analyses.host_portfolio_summary(_fact(spark, root))


def host_portfolio_summary_corrected(spark: SparkSession, root: str) -> DataFrame:
    return analyses.host_portfolio_summary_corrected(_fact_corrected(spark, root))


def single_listing_hosts(spark: SparkSession, root: str) -> DataFrame:
    return analyses.single_listing_hosts(_fact(spark, root))


def single_listing_hosts_corrected(spark: SparkSession, root: str) -> DataFrame:
    return analyses.single_listing_hosts_corrected(_stage(spark, root))


def single_listing_host_locations(spark: SparkSession, root: str) -> DataFrame:
    return analyses.single_listing_host_locations(
        _fact(spark, root), _geo(spark, root), _medians_dim(spark, root)
    )


def mortgage_coverage(spark: SparkSession, root: str, since: date | None = None) -> DataFrame:
    return analyses.mortgage_coverage(_fact(spark, root), _geo(spark, root), _medians_dim(spark, root), since)


def census_profile(spark: SparkSession, root: str, suburbs: list | None = None) -> DataFrame:
    return analyses.census_profile(_geo(spark, root), _population_dim(spark, root), suburbs)


def best_worst_age_profile(spark: SparkSession, root: str) -> DataFrame:
    return analyses.best_worst_age_profile(
        _fact(spark, root), _codes(spark, root), _population_dim(spark, root)
    )


def host_home_lga_share(spark: SparkSession, root: str) -> DataFrame:
    return analyses.host_home_lga_share(_stage(spark, root), _geo(spark, root))


# Upserts, quality and history ----------------------------------------------------


def _merged(spark: SparkSession, root: str, extra: tuple = ()) -> DataFrame:
    return history.merge_listing_corrections(Inputs(spark, root).listing_rows, extra)


def _merged_once(spark: SparkSession, root: str, extra: tuple = ()) -> DataFrame:
    """The current listing-months, stored for a query that reads them several times."""
    return catalog.store(_merged(spark, root, extra), os.path.join(catalog.new_work_dir(spark, "merged"), "listing_months"))


def merge_listing_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Upserts the monthly deliveries and then the late ones into a stored listing-month table."""
    rows, table = Inputs(spark, root).listing_rows, os.path.join(catalog.new_work_dir(spark, "merge"), "listing_months")
    late = F.coalesce(F.col("source_file").contains("/late/"), F.lit(False))
    history.upsert_listing_months(rows.where(~late), table, 0)
    history.upsert_listing_months(rows.where(late), table, 1)
    return history.current_listing_months(spark, table)


def listing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.listing_quality_report(Inputs(spark, root).listing_rows, _codes(spark, root))


def quarantine_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    target = catalog.new_work_dir(spark, "quarantine")
    return pipeline.quarantine_listings(Inputs(spark, root).listing_rows, _codes(spark, root), target)


def listing_month_versions(spark: SparkSession, root: str) -> DataFrame:
    return quality.listing_month_versions(Inputs(spark, root).listing_rows)


def unmatched_listing_districts(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_listing_districts(_stage(spark, root), _codes(spark, root))


def suburb_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.suburb_name_conflicts(staging.stage_lga_suburbs(Inputs(spark, root).lga_suburbs))


def census_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return quality.census_coverage_gaps(
        _codes(spark, root),
        staging.stage_census_population(t.census_population),
        staging.stage_census_medians(t.census_medians),
    )


def host_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.host_identity_conflicts(_stage(spark, root))


def listing_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return history.listing_lifecycle(_merged(spark, root))


def listing_churn_by_month(spark: SparkSession, root: str) -> DataFrame:
    return history.listing_churn_by_month(_merged(spark, root))


def active_streaks(spark: SparkSession, root: str) -> DataFrame:
    return history.active_streaks(_merged(spark, root))


def host_monthly_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return history.host_monthly_portfolio(_merged(spark, root))


def superhost_transitions(spark: SparkSession, root: str) -> DataFrame:
    return history.superhost_transitions(_merged(spark, root))


def listing_price_changes(spark: SparkSession, root: str, threshold: float = 50.0) -> DataFrame:
    return history.listing_price_changes(_merged(spark, root), threshold)


def host_tenure_cohorts(spark: SparkSession, root: str) -> DataFrame:
    since = history.staged_rows_with_load(Inputs(spark, root).listing_rows).select(
        "listing_id", "month_year", "host_since"
    )
    return history.host_tenure_cohorts(_merged(spark, root), since)


def occupancy_by_district_month(spark: SparkSession, root: str) -> DataFrame:
    return market.occupancy_by_district_month(_merged(spark, root))


def room_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return market.room_type_mix(_merged(spark, root))


def price_quartiles_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    return market.price_quartiles_by_room_type(_merged(spark, root))


def review_score_trends(spark: SparkSession, root: str) -> DataFrame:
    scores = (
        "review_scores_accuracy",
        "review_scores_cleanliness",
        "review_scores_checkin",
        "review_scores_communication",
        "review_scores_value",
    )
    return market.review_score_trends(_merged(spark, root, extra=scores))


def revenue_per_capita_by_district(spark: SparkSession, root: str) -> DataFrame:
    return market.revenue_per_capita_by_district(_merged(spark, root), _codes(spark, root), stage_census_population(spark, root))


def revenue_vs_rent_by_district(spark: SparkSession, root: str) -> DataFrame:
    return market.revenue_vs_rent_by_district(_merged(spark, root), _codes(spark, root), stage_census_medians(spark, root))


def district_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return market.district_revenue_share(_merged(spark, root))


def top_hosts_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return market.top_hosts_by_revenue(_merged(spark, root), k)


def commercial_host_share(spark: SparkSession, root: str) -> DataFrame:
    return market.commercial_host_share(_merged(spark, root))


def mortgage_coverage_corrected(spark: SparkSession, root: str) -> DataFrame:
    return analyses.mortgage_coverage_corrected(
        _merged(spark, root), _stage(spark, root), _codes(spark, root), _medians_dim(spark, root)
    )


def approx_median_price_by_district(spark: SparkSession, root: str) -> DataFrame:
    return market.approx_median_price_by_district(_merged(spark, root))


def approx_distinct_hosts_by_district(spark: SparkSession, root: str) -> DataFrame:
    staged = history.staged_rows_with_load(Inputs(spark, root).listing_rows)
    return market.approx_distinct_hosts_by_district(staged)


def approx_heavy_hosts(spark: SparkSession, root: str) -> DataFrame:
    return market.approx_heavy_hosts(Inputs(spark, root).listing_rows)


def census_revenue_correlations(spark: SparkSession, root: str) -> DataFrame:
    medians = staging.stage_census_medians(Inputs(spark, root).census_medians, keep_averages_fractional=True)
    return market.census_revenue_correlations(
        revenue_vs_rent_by_district(spark, root), stage_census_population(spark, root), medians
    )


def matched_price_index(spark: SparkSession, root: str) -> DataFrame:
    return market.matched_price_index(_merged(spark, root))


def listing_price_position(spark: SparkSession, root: str) -> DataFrame:
    return market.listing_price_position(_merged(spark, root))


def host_history(spark: SparkSession, root: str) -> DataFrame:
    """Stores the periods of all hosts and returns them."""
    path = os.path.join(catalog.new_work_dir(spark, "hosts"), "host_history")
    return catalog.store(history.host_history(_merged(spark, root, extra=("host_name",))), path)


def listing_month_versions_detail(spark: SparkSession, root: str) -> DataFrame:
    return quality.listing_month_versions_detail(Inputs(spark, root).listing_rows)


# Bookings and patterns -------------------------------------------------------------


def booking_terms(spark: SparkSession, root: str) -> DataFrame:
    merged = _merged_once(spark, root, extra=("host_name",))
    return bookings.booking_terms(Inputs(spark, root).bookings, merged, history.host_history(merged))


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return bookings.double_bookings(Inputs(spark, root).bookings)


def dm_booked_stays(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the mart and sets bookings with an impossible number of nights aside."""
    booked = Inputs(spark, root).bookings
    catalog.store(bookings.unusable_bookings(booked), os.path.join(_refresh_root(spark), "staging", "unusable_bookings"))
    return _published(spark, bookings.dm_booked_stays(booked, _merged_once(spark, root)), "dm_booked_stays")


def suburb_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return bookings.suburb_name_suggestions(t.bookings, t.listing_rows, t.lga_suburbs)


def rolling_distinct_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Summarises the monthly deliveries, then adds the late ones, and answers from the stored summaries."""
    rows, table = Inputs(spark, root).listing_rows, os.path.join(catalog.new_work_dir(spark, "hosts"), "host_summaries")
    late = F.coalesce(F.col("source_file").contains("/late/"), F.lit(False))
    summaries.add_host_summaries(history.staged_rows_with_load(rows.where(~late)), table, 0)
    summaries.add_host_summaries(history.staged_rows_with_load(rows.where(late)), table, 1)
    return summaries.rolling_distinct_hosts(spark, table)


def unbeaten_listing_types(spark: SparkSession, root: str) -> DataFrame:
    return patterns.unbeaten_listing_types(_merged(spark, root))


def districts_held_together(spark: SparkSession, root: str) -> DataFrame:
    return patterns.districts_held_together(_stage(spark, root))


def lasting_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return patterns.lasting_level_shifts(_merged(spark, root))


# Deliveries ------------------------------------------------------------------------


def monthly_delivery_run(spark: SparkSession, root: str) -> DataFrame:
    target = catalog.new_work_dir(spark, "deliveries")
    return deliveries.monthly_delivery_run(spark, Inputs(spark, root).listing_rows, _codes(spark, root), target)


def erase_hosts(spark: SparkSession, root: str, host_ids: list | None = None) -> DataFrame:
    """Builds the stored listing tables and erases hosts from them, by default the one with the most rows."""
    rows, codes, target = Inputs(spark, root).listing_rows, _codes(spark, root), catalog.new_work_dir(spark, "erasure")
    if host_ids is None:
        known = rows.where(F.col("host_id").isNotNull()).groupBy("host_id").count()
        host_ids = [r.host_id for r in known.orderBy(F.desc("count"), "host_id").limit(1).collect()]
    erasure.build_tables(rows, codes, target)
    return erasure.erase_hosts(spark, codes, target, host_ids)


def late_file_restatement(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.late_file_restatement(Inputs(spark, root).listing_rows)


def landed_file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return deliveries.landed_file_reconciliation(t.landed_files, t.listing_rows)


# Files, refresh jobs and exports -------------------------------------------------


def landed_file_routing(spark: SparkSession, root: str) -> DataFrame:
    return files.route_landed_files(Inputs(spark, root).landed_files)


def refresh_reference_data(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return pipeline.refresh_reference_data(
        spark, t.lga_codes, t.lga_suburbs, t.census_population, t.census_medians, _refresh_root(spark), REFRESH_PREFIX
    )


def refresh_listings(spark: SparkSession, root: str) -> DataFrame:
    """Refreshes the reference data first, as the listings' geography comes from it."""
    refresh_reference_data(spark, root).collect()
    return pipeline.refresh_listings(spark, Inputs(spark, root).listing_rows, _refresh_root(spark), REFRESH_PREFIX)


def read_mart(spark: SparkSession, root: str, name: str = pipeline.MARTS[0]) -> DataFrame:
    """Refreshes everything from ``root`` and reads one of the published marts back by its name."""
    refresh_listings(spark, root)
    return pipeline.read_mart(spark, _refresh_root(spark), name)


def refresh_fact_months(spark: SparkSession, root: str) -> DataFrame:
    """Stores the corrected fact as it stood when the latest month began landing, then
    refreshes the months touched by everything that landed after."""
    rows = Inputs(spark, root).listing_rows
    month = file_month("source_file")
    latest = rows.agg(F.max(month)).scalar()
    since = rows.where(month == latest).agg(F.min("loaded_at") - F.expr("INTERVAL 1 SECOND")).first()[0]
    fact_path = os.path.join(catalog.new_work_dir(spark, "fact"), "fact_listing_corrected")
    old = rows.where(F.col("loaded_at") <= F.lit(since))
    pipeline.write_fact(star.fact_listing_corrected(staging.stage_listings(old), _codes(spark, root)), fact_path)
    return pipeline.refresh_fact_months(spark, rows, _codes(spark, root), fact_path, since)


# Clusters and models ---------------------------------------------------------------


def host_entity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return quality.host_entity_clusters(_stage(spark, root))


def price_model_by_attributes(spark: SparkSession, root: str) -> DataFrame:
    return models.price_model_by_attributes(_merged(spark, root))


def inactivity_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.inactivity_forecast(_merged(spark, root))


# Key audits ----------------------------------------------------------------------


def _star_tables(spark: SparkSession, root: str) -> dict:
    stage = _stage(spark, root)
    return {
        "dim_census_population": _population_dim(spark, root),
        "dim_census_medians": _medians_dim(spark, root),
        "dim_review": star.dim_review(stage),
        "dim_host": star.dim_host(stage),
        "dim_property": star.dim_property(stage),
        "dim_lga_suburb": _geo(spark, root),
        "fact_listing": _fact(spark, root),
    }


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_primary_keys(_star_tables(spark, root))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    tables = _star_tables(spark, root)
    return audits.audit_foreign_keys(tables.pop("fact_listing"), tables)


def discover_keys(spark: SparkSession, root: str, max_columns: int = 3) -> DataFrame:
    t = Inputs(spark, root)
    tables = {name: getattr(t, name) for name in ("listing_rows", "bookings", "landed_files")}
    return audits.discover_keys(tables | {"dim_lga_suburb": _geo(spark, root)}, max_columns)
