"""Hand-built cases for column rules and mart semantics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.functions.columns import (
    cast_integer,
    file_month_label,
    null_token,
    parse_day_month_year,
    parse_flag,
    ratio_half_up,
    surrogate_key,
)
from staylens.plans import quality, star


def test_null_tokens_become_null_and_other_text_is_kept(spark):
    df = spark.createDataFrame([("",), ("\\N",), ("NULL",), ("NUL",), (" Bondi ",), (None,)], "s string")
    assert [r[0] for r in df.select(null_token("s")).collect()] == [None, None, None, None, " Bondi ", None]


def test_flags_dates_and_integer_casts(spark):
    df = spark.createDataFrame([("t", "3/04/2019", 0.8), ("f", "03/04/2019", 2.5), ("NUL", "", None)], "f string, d string, x double")
    rows = df.select(parse_flag("f"), parse_day_month_year("d"), cast_integer("x")).collect()
    assert [tuple(r) for r in rows] == [
        (True, dt.date(2019, 4, 3), 1),
        (False, dt.date(2019, 4, 3), 3),
        (None, None, None),
    ]


def test_unparseable_flag_fails(spark):
    df = spark.createDataFrame([("yes",)], "f string")
    with pytest.raises(Exception):
        df.select(parse_flag("f")).collect()


def test_month_label_from_file_name_at_any_depth(spark):
    df = spark.createDataFrame(
        [("listings/a/05_2020.csv",), ("listings/a/late/06_2020.csv",), ("file:/x/y/listings/07_2021.csv",)], "p string"
    )
    assert [r[0] for r in df.select(file_month_label("p")).collect()] == ["05-2020", "06-2020", "07-2021"]


def test_surrogate_key_keeps_null_positions_apart(spark):
    df = spark.createDataFrame([(9, None), (None, 9), (9, None)], "a long, b long")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1]


def test_half_up_rounding_of_integer_ratios(spark):
    df = spark.createDataFrame([(96, 99), (2, 0), (3, 2)], "p long, n long").where("n > 0")
    out = df.select(ratio_half_up((F.col("n") - F.col("p")) * 100, F.col("p"), 2)).collect()
    assert [r[0] for r in out] == [3.13, -33.33]


def _fact_rows(spark):
    # Made-up listings for the test: district A has three suburbs, B one.
    stage = spark.createDataFrame(
        [
            (1, 100.0, True, 20, True, 1, "A", "01-2020"),
            (2, 2.0, True, 10, False, 2, "A", "01-2020"),
            (3, 10.0, True, None, False, 3, "A", "01-2020"),
            (4, 20.0, True, 0, False, 3, "A", "01-2020"),
            (5, None, False, 5, True, 4, "B", "01-2020"),
        ],
        "listing_id long, price double, has_availability boolean, availability_30 long, host_is_superhost boolean,"
        " host_id long, listing_neighbourhood string, month_year string",
    )
    for c, t in [("scrape_id", "double"), ("scraped_date", "date"), ("review_scores_rating", "long"),
                 ("property_type", "string"), ("room_type", "string"), ("accommodates", "long"),
                 ("host_name", "string"), ("host_since", "date"), ("host_neighbourhood", "string"),
                 ("number_of_reviews", "double"), ("review_scores_accuracy", "long"),
                 ("review_scores_cleanliness", "long"), ("review_scores_checkin", "long"),
                 ("review_scores_communication", "long"), ("review_scores_value", "long")]:
        stage = stage.withColumn(c, F.lit(None).cast(t))
    geo = spark.createDataFrame(
        [("1", "A", "X"), ("1", "A", "Y"), ("1", "a", "Z"), ("2", "B", "W")], "lga_code string, lga_name string, suburb_name string"
    )
    return stage, geo


JANUARY, FEBRUARY = dt.date(2020, 1, 1), dt.date(2020, 2, 1)


def test_fact_keys_are_worked_out_once_per_listing(spark):
    stage, geo = _fact_rows(spark)
    plan = star.fact_listing(stage, geo)._jdf.queryExecution().analyzed().toString()
    assert plan.index("Join LeftOuter") < plan.index("xxhash64")


def _two_months(spark):
    # Made-up fact rows: one district and one property combination, which grows from two to three active listings.
    rows = [
        (1, 11, True, True, 20, 100.0, 90, JANUARY),
        (2, 11, True, False, 30, 50.0, None, JANUARY),
        (3, 12, False, False, 0, 999.0, 10, JANUARY),
        (1, 11, True, False, 10, 80.0, None, FEBRUARY),
        (2, 13, True, False, 10, 40.0, None, FEBRUARY),
        (3, 12, True, False, 10, 60.0, None, FEBRUARY),
    ]
    fact = spark.createDataFrame(
        rows,
        "listing_id long, host_id long, has_availability boolean, host_is_superhost boolean, availability_30 long,"
        " price double, review_scores_rating long, month_year date",
    )
    return fact.withColumns(
        {"listing_neighbourhood": F.lit("A"), "property_type": F.lit("House"), "room_type": F.lit(None).cast("string"), "accommodates": F.lit(4)}
    )


@pytest.mark.parametrize("order", [1, -1])
def test_versions_are_compared_with_all_tied_predecessors(spark, small, order):
    row = spark.read.parquet(f"{small}/listing_rows.parquet").limit(1).collect()[0].asDict()
    changes = [(1, {}), (2, {"price": 5.0}), (2, {"room_type": "other"}), (3, {"price": 5.0, "room_type": "other"}), (4, {})]
    rows = [row | {"price": 1.0, "room_type": "one", "accommodates": n, "loaded_at": dt.datetime(2024, 6, n)} | new for n, new in changes]
    schema = spark.read.parquet(f"{small}/listing_rows.parquet").schema
    found = quality.listing_month_versions_detail(spark.createDataFrame(rows[::order], schema)).orderBy("first_loaded_at", "price")
    assert [(r["version"], r["changed_columns"]) for r in found.collect()] == [
        (1, []),
        (2, ["room_type", "accommodates"]),
        (2, ["accommodates", "price"]),
        (4, ["room_type", "accommodates", "price"]),
        (5, ["room_type", "accommodates", "price"]),
    ]
