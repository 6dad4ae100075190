"""Star schema: geography and census dimensions, hashed listing dimensions and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import month_label_to_date, strip_prefix, surrogate_key
from staylens.schemas import HOST_ATTRIBUTES, PROPERTY_ATTRIBUTES, REVIEW_ATTRIBUTES


def dim_lga_suburb(codes: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Full outer join of staged codes and suburbs on case-folded district name.

    Code and district name come from the code side only, the suburb from the
    suburb side; a suburb whose district has no code keeps neither.
    """
    c = codes.alias("c")
    s = suburbs.alias("s")
    return c.join(s, F.lower(F.col("c.lga_name")) == F.lower(F.col("s.lga_name")), "full").select(
        F.col("c.lga_code").alias("lga_code"),
        F.col("c.lga_name").alias("lga_name"),
        F.col("s.suburb_name").alias("suburb_name"),
    )


def dim_census_population(staged: DataFrame) -> DataFrame:
    """Census counts with the bare district code in front."""
    return staged.select(strip_prefix("lga_code").alias("code"), "*")


def dim_census_medians(staged: DataFrame) -> DataFrame:
    """Census medians with the bare district code in front."""
    return staged.select(strip_prefix("lga_code").alias("code"), "*")


def property_key():
    return surrogate_key(*PROPERTY_ATTRIBUTES)


def host_key():
    return surrogate_key(*HOST_ATTRIBUTES)


def review_key():
    return surrogate_key(*REVIEW_ATTRIBUTES)


def dim_review(stage: DataFrame) -> DataFrame:
    """Distinct review tuples (count and five sub-scores) with their hash key."""
    return stage.select(*REVIEW_ATTRIBUTES).distinct().select(
        review_key().alias("review_hash_key"), *REVIEW_ATTRIBUTES
    )


def dim_host(stage: DataFrame) -> DataFrame:
    """Distinct (name, join date, home suburb) tuples with their hash key; host_id is not part of it."""
    return stage.select(*HOST_ATTRIBUTES).distinct().select(
        host_key().alias("host_hash_key"), *HOST_ATTRIBUTES
    )


def dim_property(stage: DataFrame) -> DataFrame:
    """Distinct (property type, room type, guests) combinations with their hash key."""
    return stage.select(*PROPERTY_ATTRIBUTES).distinct().select(
        property_key().alias("property_hash_key"), *PROPERTY_ATTRIBUTES
    )


def _fact_columns(listing_lga_code) -> list:
    return [
        "listing_id",
        "scrape_id",
        "scraped_date",
        "host_id",
        "listing_neighbourhood",
        listing_lga_code.alias("listing_lga_code"),
        "price",
        "has_availability",
        "availability_30",
        "review_scores_rating",
        "host_is_superhost",
        month_label_to_date("month_year").alias("month_year"),
        property_key().alias("property_hash_key"),
        host_key().alias("host_hash_key"),
        review_key().alias("review_hash_key"),
    ]


def keyed_listings(stage: DataFrame, extra: tuple = ()) -> DataFrame:
    """The fact's columns, one row per staged row, with the district code still NULL."""
    return stage.select(*_fact_columns(F.lit(None).cast("string")), *extra)


def repeat_by_suburb(keyed: DataFrame, geo: DataFrame) -> DataFrame:
    """Repeats every row of ``keyed_listings`` once per suburb of its district and adds the district code."""
    names = geo.where(F.col("lga_name").isNotNull()).select(
        F.col("lga_code").alias("_geo_code"), F.lower("lga_name").alias("_geo_name")
    )
    joined = keyed.join(names, F.lower("listing_neighbourhood") == F.col("_geo_name"), "left")
    return joined.withColumn("listing_lga_code", F.col("_geo_code")).select(*keyed.columns)


def fact_listing(stage: DataFrame, geo: DataFrame, extra: tuple = ()) -> DataFrame:
    """The listing fact in its default form.

    Staged rows are left-joined to the suburb-grain geography on district
    name, so a listing repeats once per suburb of its district; unmatched rows
    stay once with a NULL code. Keys and month are worked out before the rows
    repeat. ``extra`` keeps further staged columns after the fact columns (the
    marts use the property attributes).
    """
    return repeat_by_suburb(keyed_listings(stage, extra), geo)


COPIES = "_copies"


def fact_listing_weighted(stage: DataFrame, geo: DataFrame, extra: tuple = ()) -> DataFrame:
    """The listing fact with its suburb repetition folded into a multiplicity column.

    ``fact_listing`` repeats a staged row once per geography row of its
    district, and the copies differ only in the suburb, which the fact does not
    keep. This form holds each staged row once per distinct district code with
    ``_copies`` = the number of copies, so aggregates weight by it instead of
    reading up to ~57 times more rows. Unmatched rows have one copy.
    """
    weights = (
        geo.where(F.col("lga_name").isNotNull())
        .groupBy(F.lower("lga_name").alias("_geo_name"), F.col("lga_code").alias("_geo_code"))
        .agg(F.count(F.lit(1)).alias(COPIES))
    )
    joined = stage.join(
        weights,
        F.lower(stage["listing_neighbourhood"]) == F.col("_geo_name"),
        "left",
    )
    return joined.select(
        *_fact_columns(F.col("_geo_code")),
        *extra,
        F.coalesce(F.col(COPIES), F.lit(1)).cast("bigint").alias(COPIES),
    )


def copies(df: DataFrame):
    """The multiplicity of each row: ``_copies`` if the fact carries it, else 1."""
    return F.col(COPIES) if COPIES in df.columns else F.lit(1).cast("bigint")


def expand_copies(df: DataFrame) -> DataFrame:
    """Back from the weighted form to one row per copy."""
    if COPIES not in df.columns:
        return df
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(COPIES)))).drop("_copy", COPIES)


def district_codes(codes: DataFrame) -> DataFrame:
    """One row per distinct (code, case-folded name) of the code list."""
    return (
        codes.where(F.col("lga_name").isNotNull())
        .select(F.col("lga_code").alias("_geo_code"), F.lower("lga_name").alias("_geo_name"))
        .distinct()
    )


def fact_listing_corrected(stage: DataFrame, codes: DataFrame, extra: tuple = ()) -> DataFrame:
    """The listing fact with one row per staged row: the district code is looked up once."""
    lookup = district_codes(codes).groupBy("_geo_name").agg(F.min("_geo_code").alias("_geo_code"))
    joined = stage.join(
        lookup,
        F.lower(stage["listing_neighbourhood"]) == F.col("_geo_name"),
        "left",
    )
    return joined.select(*_fact_columns(F.col("_geo_code")), *extra)

