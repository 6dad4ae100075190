"""Staging: type the delivered rows without filtering or de-duplicating them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import (
    cast_integer,
    file_month_label,
    null_token,
    parse_day_month_year,
    parse_flag,
    parse_iso_date,
)
from staylens.schemas import CENSUS_AVERAGE_COLUMNS, CENSUS_MEDIAN_COLUMNS, CENSUS_POPULATION_COLUMNS

_TEXT = "string"


def _text(name: str):
    return null_token(F.col(name).cast(_TEXT)).alias(name)


def staged_listing_columns(rows: DataFrame) -> list:
    """The 22 typed source columns and the file month label, as expressions over ``rows``.

    ``rows`` may carry the source columns as text (a CSV scan) or already typed
    (a Parquet delivery); both give the same staged types.
    """
    numeric = {
        "listing_id": "bigint",
        "host_id": "bigint",
        "accommodates": "bigint",
        "availability_30": "bigint",
        "review_scores_rating": "bigint",
        "review_scores_accuracy": "bigint",
        "review_scores_cleanliness": "bigint",
        "review_scores_checkin": "bigint",
        "review_scores_communication": "bigint",
        "review_scores_value": "bigint",
        "scrape_id": "double",
        "number_of_reviews": "double",
        "price": "double",
    }
    types = dict(rows.dtypes)

    def number(name: str):
        t = numeric[name]
        c = F.col(name)
        if types.get(name) == "string":
            c = null_token(c)
            if t == "bigint":
                return cast_integer(c).alias(name)
        return c.cast(t).alias(name)

    return [
        number("listing_id"),
        number("scrape_id"),
        parse_iso_date("scraped_date").alias("scraped_date"),
        number("host_id"),
        _text("host_name"),
        parse_day_month_year("host_since").alias("host_since"),
        parse_flag("host_is_superhost").alias("host_is_superhost"),
        _text("host_neighbourhood"),
        _text("listing_neighbourhood"),
        _text("property_type"),
        _text("room_type"),
        number("accommodates"),
        number("price"),
        parse_flag("has_availability").alias("has_availability"),
        number("availability_30"),
        number("number_of_reviews"),
        number("review_scores_rating"),
        number("review_scores_accuracy"),
        number("review_scores_cleanliness"),
        number("review_scores_checkin"),
        number("review_scores_communication"),
        number("review_scores_value"),
        file_month_label("source_file").alias("month_year"),
    ]


def stage_listings(rows: DataFrame) -> DataFrame:
    """Typed listing rows, one per delivered row, month label from the file name."""
    return rows.select(*staged_listing_columns(rows))


def stage_listings_with_load(rows: DataFrame) -> DataFrame:
    """Staged listing rows plus ``loaded_at`` and ``source_file``, for upserts and audits."""
    return rows.select(*staged_listing_columns(rows), "loaded_at", "source_file")


def stage_lga_codes(raw: DataFrame) -> DataFrame:
    """District code list: code and name as text, null tokens to NULL."""
    return raw.select(_text("lga_code"), _text("lga_name"))


def stage_lga_suburbs(raw: DataFrame) -> DataFrame:
    """District-to-suburb list: district name and suburb name, null tokens to NULL."""
    return raw.select(_text("lga_name"), _text("suburb_name"))


def stage_census_population(raw: DataFrame) -> DataFrame:
    """Census person counts: code and 108 bigint counts."""
    return raw.select(
        _text("lga_code"), *[cast_integer(c).alias(c) for c in CENSUS_POPULATION_COLUMNS[1:]]
    )


def stage_census_medians(raw: DataFrame, keep_averages_fractional: bool = False) -> DataFrame:
    """Census medians and averages: all bigint, the two averages rounded half up.

    With ``keep_averages_fractional`` the averages stay doubles, which is what
    an analysis of household size needs.
    """
    cols = [_text("lga_code")]
    for c in CENSUS_MEDIAN_COLUMNS[1:]:
        if keep_averages_fractional and c in CENSUS_AVERAGE_COLUMNS:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(cast_integer(c).alias(c))
    return raw.select(*cols)
