"""Queries shuffle their rows once, and store what they read several times."""

from staylens import queries as q
from staylens.plans import quality
from staylens.sources.tables import Inputs


def _shuffles_by_listing(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(listing_id")


def test_versions_are_counted_in_one_shuffle(spark, small):
    assert _shuffles_by_listing(quality.listing_month_versions(Inputs(spark, small).listing_rows)) == 1


def test_all_rules_quarantine_in_one_shuffle(spark, small):
    quarantined, _ = quality.quarantine_listing_rows(Inputs(spark, small).listing_rows, q.stage_lga_codes(spark, small))
    assert _shuffles_by_listing(quarantined) == 1


def test_booking_terms_read_stored_listing_months(spark, small):
    assert any("/listing_months/" in name for name in q.booking_terms(spark, small).inputFiles())


def test_forecast_learns_from_stored_features(spark, small):
    assert any("/listing_month_features/" in name for name in q.inactivity_forecast(spark, small).inputFiles())
