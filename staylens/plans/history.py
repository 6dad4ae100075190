"""Listing and host histories over the corrected listing-month table.

``merge_listing_corrections`` applies late deliveries as upserts, keeping one
current row per listing and month. The other plans follow listings and hosts
through the months with windows partitioned by listing or host (a dozen rows
each) or with aggregations that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.columns import estimated_revenue, file_month
from staylens.operators.latest import latest_per_key, store_changes, stored_changes
from staylens.plans.staging import staged_listing_columns

MERGED_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("month_year", T.DateType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("host_neighbourhood", T.StringType()),
        T.StructField("listing_neighbourhood", T.StringType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("accommodates", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("has_availability", T.BooleanType()),
        T.StructField("availability_30", T.LongType()),
        T.StructField("host_is_superhost", T.BooleanType()),
        T.StructField("review_scores_rating", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
MERGED_COLUMNS = MERGED_SCHEMA.names
LISTING_MONTH = ["listing_id", "month_year"]


def staged_rows_with_load(rows: DataFrame) -> DataFrame:
    """Staged listing rows with the file month as a date and the landing time."""
    typed = staged_listing_columns(rows)[:-1]
    return rows.select(*typed, file_month("source_file").alias("month_year"), "loaded_at")


def merge_listing_corrections(rows: DataFrame, extra: tuple = ()) -> DataFrame:
    """One current row per (listing, month): the latest delivery wins, exact repeats count once."""
    staged = staged_rows_with_load(rows).select(*MERGED_COLUMNS, *extra)
    return latest_per_key(staged, LISTING_MONTH, "loaded_at")


def upsert_listing_months(rows: DataFrame, table: str, load: int) -> None:
    """Upserts delivered rows into the stored listing-month table; ``load`` numbers the delivery.

    Loads may come in any order, and one that is run again replaces itself.
    """
    store_changes(merge_listing_corrections(rows), table, "month_year", load)


def stored_listing_months(spark: SparkSession, table: str) -> DataFrame:
    """Every row that a load has stored, superseded ones included."""
    return stored_changes(spark, table, MERGED_SCHEMA)


def current_listing_months(spark: SparkSession, table: str, months: list | None = None) -> DataFrame:
    """The current row of every listing and month in the stored table, or of some months only."""
    stored = stored_listing_months(spark, table).select(*MERGED_COLUMNS)
    if months is not None:
        stored = stored.where(F.col("month_year").isin(months))
    return latest_per_key(stored, LISTING_MONTH, "loaded_at")


def _months_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def listing_lifecycle(merged: DataFrame) -> DataFrame:
    """Per listing: first and last month, months present and active, missed months, last price and host."""
    g = merged.groupBy("listing_id").agg(
        F.min("month_year").alias("first_month"),
        F.max("month_year").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("has_availability")).alias("active_months"),
        F.max_by(F.struct("price", "host_id"), "month_year").alias("_last"),
    )
    span = _months_index(F.col("last_month")) - _months_index(F.col("first_month")) + 1
    return g.select(
        "listing_id",
        "first_month",
        "last_month",
        "months",
        "active_months",
        (span - F.col("months")).cast("bigint").alias("gap_months"),
        F.col("_last.price").alias("last_price"),
        F.col("_last.host_id").alias("host_id"),
    )


def listing_churn_by_month(merged: DataFrame) -> DataFrame:
    """Per district and month: new, continuing, returning and gone listings.

    Presence is per listing: a listing is continuing when it has a row in the
    previous calendar month, returning when its previous row is older, new in
    its first month. It is gone from its previous district in the month after
    its last row of a run, if that month lies within the data.
    """
    w = Window.partitionBy("listing_id").orderBy("month_year")
    idx = _months_index(F.col("month_year"))
    last_month = merged.agg(F.max("month_year")).scalar()
    rows = merged.select(
        "listing_id",
        "listing_neighbourhood",
        "month_year",
        (idx - _months_index(F.lag("month_year").over(w))).alias("_since_prev"),
        (_months_index(F.lead("month_year").over(w)) - idx).alias("_until_next"),
    )
    present = rows.select(
        "listing_neighbourhood",
        "month_year",
        F.col("_since_prev").isNull().cast("int").alias("new_listings"),
        F.coalesce(F.col("_since_prev") == 1, F.lit(False)).cast("int").alias("continuing"),
        F.coalesce(F.col("_since_prev") > 1, F.lit(False)).cast("int").alias("returning"),
        F.lit(0).alias("gone"),
    )
    next_month = F.add_months(F.col("month_year"), 1)
    gone = rows.where(
        (F.col("_until_next").isNull() | (F.col("_until_next") > 1)) & (next_month <= last_month)
    ).select(
        "listing_neighbourhood",
        next_month.alias("month_year"),
        F.lit(0).alias("new_listings"),
        F.lit(0).alias("continuing"),
        F.lit(0).alias("returning"),
        F.lit(1).alias("gone"),
    )
    counts = ["new_listings", "continuing", "returning", "gone"]
    return (
        present.unionByName(gone)
        .groupBy("listing_neighbourhood", "month_year")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
        .where(F.greatest(*[F.col(c) for c in counts]) > 0)
    )


def active_streaks(merged: DataFrame) -> DataFrame:
    """Per listing: longest run of consecutive active months, its start, and the run open at the latest month."""
    latest = merged.agg(F.max("month_year")).scalar()
    active = merged.where(F.col("has_availability")).select("listing_id", "month_year")
    w = Window.partitionBy("listing_id").orderBy("month_year")
    runs = (
        active.withColumn("_run", _months_index(F.col("month_year")) - F.row_number().over(w))
        .groupBy("listing_id", "_run")
        .agg(
            F.min("month_year").alias("start"),
            F.max("month_year").alias("end"),
            F.count(F.lit(1)).alias("length"),
        )
    )
    per_listing = runs.groupBy("listing_id").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), F.col("start").alias("start"))).alias("_best"),
        F.max(F.when(F.col("end") == latest, F.col("length"))).alias("_current"),
    )
    listings = merged.select("listing_id").distinct()
    return listings.join(per_listing, "listing_id", "left").select(
        "listing_id",
        F.coalesce(-F.col("_best.neg"), F.lit(0)).cast("bigint").alias("longest_streak"),
        F.col("_best.start").alias("streak_start"),
        F.coalesce(F.col("_current"), F.lit(0)).cast("bigint").alias("current_streak"),
    )


def host_monthly_portfolio(merged: DataFrame) -> DataFrame:
    """Per host and month: listings, active listings, districts, revenue and superhost status."""
    return (
        merged.where(F.col("host_id").isNotNull())
        .groupBy("host_id", "month_year")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_if(F.col("has_availability")).alias("active_listings"),
            F.count_distinct(F.lower("listing_neighbourhood")).alias("districts"),
            F.sum(estimated_revenue()).alias("total_estimated_revenue"),
            F.max("host_is_superhost").alias("superhost"),
        )
    )


def superhost_transitions(merged: DataFrame) -> DataFrame:
    """Months in which a host gained or lost superhost status against its previous known month."""
    status = (
        merged.where(F.col("host_id").isNotNull())
        .groupBy("host_id", "month_year")
        .agg(F.max("host_is_superhost").alias("status"))
        .where(F.col("status").isNotNull())
    )
    prev = F.lag("status").over(Window.partitionBy("host_id").orderBy("month_year"))
    return (
        status.withColumn("_prev", prev)
        .where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("status")))
        .select(
            "host_id",
            "month_year",
            F.when(F.col("status"), "gained").otherwise("lost").alias("change"),
        )
    )


def listing_price_changes(merged: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Listings whose price moved by at least ``threshold`` percent since the previous calendar month."""
    w = Window.partitionBy("listing_id").orderBy("month_year")
    rows = merged.select(
        "listing_id",
        "month_year",
        "price",
        F.lag("price").over(w).alias("previous_price"),
        F.lag("month_year").over(w).alias("_prev_month"),
    )
    change = F.lit(100.0) * (F.col("price") - F.col("previous_price")) / F.col("previous_price")
    return (
        rows.where(
            (F.col("_prev_month") == F.add_months(F.col("month_year"), -1))
            & F.col("price").isNotNull()
            & F.col("previous_price").isNotNull()
            & (F.col("previous_price") > 0)
        )
        .withColumn("_change", change)
        .where(F.abs(F.col("_change")) >= F.lit(threshold))
        .select(
            "listing_id",
            "month_year",
            "previous_price",
            "price",
            F.round(F.col("_change"), 2).alias("change_pct"),
        )
    )


def host_tenure_cohorts(merged: DataFrame, stage_since: DataFrame) -> DataFrame:
    """Hosts by the year they joined: hosts, listings, superhosts now, listings per host.

    ``stage_since`` holds (listing_id, month_year, host_since) of the staged
    rows; a host's join date is the greatest one on its rows of its latest month.
    """
    rows = merged.where(F.col("host_id").isNotNull())
    host_months = rows.join(stage_since, LISTING_MONTH, "left").groupBy("host_id", "month_year").agg(
        F.max("host_since").alias("_since"),
        F.max(F.coalesce(F.col("host_is_superhost"), F.lit(False))).alias("_super"),
    )
    since = host_months.groupBy("host_id").agg(
        F.max_by("_since", "month_year").alias("_since"), F.max_by("_super", "month_year").alias("_super")
    )
    listings = rows.groupBy("host_id").agg(F.count_distinct("listing_id").alias("_listings"))
    hosts = since.join(listings, "host_id", "inner").withColumn("cohort", F.year("_since").cast("bigint"))
    return hosts.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("_listings").cast("bigint").alias("listings"),
        F.count_if(F.col("_super")).alias("superhosts"),
        (F.sum("_listings") / F.count(F.lit(1))).alias("listings_per_host"),
    )


def host_history(merged: DataFrame) -> DataFrame:
    """Periods in which a host's name, home suburb and superhost status stayed the same.

    ``merged`` also holds ``host_name``. A month's value is the most frequent one on the host's rows,
    the lowest of several; a month without any keeps the last one. ``valid_to`` is the first
    month of the next period, NULL for the current one.
    """
    values = ["host_name", "host_neighbourhood", "host_is_superhost"]
    by_month = Window.partitionBy("host_id").orderBy("month_year")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = (
        merged.where(F.col("host_id").isNotNull())
        .groupBy("host_id", "month_year")
        .agg(*[F.mode(v, True).alias(v) for v in values])
        .select("host_id", "month_year", *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values])
    )
    state = F.struct(*values)
    starts = months.withColumn("_before", F.lag(state).over(by_month)).where(~state.eqNullSafe(F.col("_before")))
    return starts.select(
        "host_id", F.col("month_year").alias("valid_from"), F.lead("month_year").over(by_month).alias("valid_to"), *values
    )
