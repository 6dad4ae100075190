"""Best listing types and mortgage coverage over small made-up facts, with rows worked out by hand."""

import datetime as dt

import pytest

from staylens.plans import analyses

MARCH, APRIL = dt.date(2024, 3, 1), dt.date(2024, 4, 1)


@pytest.fixture
def kinds(spark):
    """District, type, guests, free nights, price, active and how often the fact repeats the row."""
    rows = [
        ("A", "flat", 2, 0, 10.0, True, 1),
        ("A", "house", 4, 0, 100.0, True, 1),
        ("A", "villa", 8, 0, 200.0, True, 1),
        ("A", "hut", 1, 10, 1000.0, True, 1),
        ("B", "tent", 2, None, 500.0, True, 1),
        ("B", "flat", 3, 15, 600.0, True, 1),
        ("B", "flat", 3, 20, 60.0, True, 2),
        ("B", "cabin", 2, 15, 10.0, True, 1),
        ("B", "loft", 1, 5, 100.0, False, 1),
        ("C", "flat", 2, 0, 20.0, True, 3),
        ("D", "flat", 2, 29, 1.0, True, 1),
        (None, "flat", 2, 0, 9999.0, True, 1),
    ]
    kind = "listing_neighbourhood string, property_type string, accommodates long, availability_30 long, price double, has_availability boolean, _copies long"
    return spark.createDataFrame(rows, kind).selectExpr("*", "'entire' AS room_type")


def test_best_types_have_the_most_stays_then_the_best_revenue_per_guest(kinds):
    found = {tuple(r) for r in analyses.best_listing_type(kinds, k=2).collect()}
    assert found == {
        ("A", "house", "entire", 4, 750.0, 1),
        ("A", "villa", "entire", 8, 750.0, 1),  # a tie stays
        ("B", "tent", "entire", 2, None, 1),  # unknown stays rank first
    }


def test_corrected_best_types_count_active_rows_and_known_stays(kinds):
    found = {tuple(r) for r in analyses.best_listing_type_corrected(kinds.drop("_copies"), k=2).collect()}
    flat = (15 * 600.0 + 2 * 0 + 10 * 60.0) / 2
    assert found == {
        ("A", "house", "entire", 4, 30, 3000.0, 750.0),
        ("A", "villa", "entire", 8, 30, 6000.0, 750.0),
        ("B", "flat", "entire", 3, 15, flat, flat / 3),
    }


def test_mortgages_of_hosts_with_a_single_row(spark):
    rows = [
        (1, "North", 10, 100.0, APRIL, 1),  # 2000 against 1200
        (2, "NORTH", 18, 100.0, APRIL, 1),  # exactly 1200
        (3, "North", 0, 100.0, MARCH, 1),  # too old
        (4, "North", 0, 100.0, APRIL, 2),  # repeated for two suburbs
        (5, "North", 0, 100.0, APRIL, 1),
        (5, "Twin", 0, 100.0, MARCH, 1),  # two rows
        (6, "Twin", 0, 60.0, APRIL, 1),  # 1800 against the mean of 1200 and 2160
        (7, "Twin", 0, 50.0, APRIL, 1),
        (8, "Elsewhere", 0, 9999.0, APRIL, 1),  # not in the census
        (9, "North", 0, None, APRIL, 1),
        (10, None, 0, 5.0, APRIL, 1),
    ]
    kind = "host_id long, listing_neighbourhood string, availability_30 long, price double, month_year date, _copies long"
    fact = spark.createDataFrame(rows, kind).selectExpr("host_id AS listing_id", "*")
    geo = spark.createDataFrame([("1", "north", "x"), ("2", "twin", "y"), ("3", "TWIN", "z")], "lga_code string, lga_name string, suburb_name string")
    medians = spark.createDataFrame([("1", "LGA1", 100), ("2", "LGA2", 100), ("3", "LGA3", 180)], "code string, lga_code string, median_mortgage_repay_monthly long")
    found = [tuple(r) for r in analyses.mortgage_coverage(fact, geo, medians).collect()]
    assert found == [
        (1, "North", 2000.0, True), (2, "NORTH", 1200.0, False), (6, "Twin", 1800.0, True), (7, "Twin", 1500.0, False),
        (8, "Elsewhere", 299970.0, False), (9, "North", None, False), (10, None, 150.0, False),
    ]
    assert {r["host_id"] for r in analyses.mortgage_coverage(fact, geo, medians, MARCH).collect()} == {1, 2, 3, 6, 7, 8, 9, 10}
