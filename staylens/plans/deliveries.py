"""Monthly deliveries: applying each one end to end, and comparing what landed, early and late.

A delivery is everything that was loaded in one UTC calendar month. Its number is that month,
so running it again replaces what it stored before, wherever it was stopped.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.columns import estimated_revenue, file_month
from staylens.operators.latest import LOAD, latest_per_key, store_changes, version
from staylens.plans import quality
from staylens.plans.history import LISTING_MONTH, MERGED_COLUMNS, stored_listing_months
from staylens.plans.staging import staged_listing_columns
from staylens.sources.files import route_landed_files
from staylens.streaming.ingest import refresh_district_months

LISTING_MONTHS, DISTRICT_MONTHS, QUARANTINED = "listing_months", "district_months", "quarantined_rows"


def delivery_number(loaded_at: str = "loaded_at") -> Column:
    """Months since year 0 of the UTC month in which a row was loaded."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(loaded_at) / 86400).cast("int"))
    return (F.year(day) * 12 + F.month(day) - 1).cast("bigint")


def delivery_month(number: int) -> date:
    return date(number // 12, number % 12 + 1, 1)


def delivered_in(rows: DataFrame, number: int) -> DataFrame:
    """The rows of one delivery; the bounds on ``loaded_at`` reach the scan."""
    low, high = (
        F.timestamp_seconds(F.lit(int(datetime(m.year, m.month, 1, tzinfo=timezone.utc).timestamp())))
        for m in (delivery_month(number), delivery_month(number + 1))
    )
    return rows.where((F.col("loaded_at") >= low) & (F.col("loaded_at") < high))


def apply_delivery(spark: SparkSession, rows: DataFrame, codes: DataFrame, number: int, target: str) -> None:
    """Quarantines a delivery's bad rows, upserts the clean ones and refreshes the district months they touch.

    The three tables lie under ``target``. A delivery that was stopped midway is repaired by running it again.
    """
    flagged = quality.flagged_deliveries(delivered_in(rows, number), codes).persist(StorageLevel.DISK_ONLY)
    quarantined, clean = quality.split_flagged(flagged)
    store_changes(quarantined, os.path.join(target, QUARANTINED), "month_year", number)
    current = latest_per_key(clean.select(*MERGED_COLUMNS), LISTING_MONTH, "loaded_at")
    table = os.path.join(target, LISTING_MONTHS)
    store_changes(current, table, "month_year", number)
    flagged.unpersist()
    refresh_district_months(spark, number, table, os.path.join(target, DISTRICT_MONTHS))


def delivery_log(spark: SparkSession, rows: DataFrame, codes: DataFrame, target: str) -> DataFrame:
    """Per applied delivery: rows delivered and quarantined, listing-months new and delivered again, months touched."""
    checked = quality.checked_deliveries(rows, codes).groupBy(delivery_number().alias(LOAD)).agg(
        F.sum("_copies").alias("rows"), (F.sum("_copies") - F.count_if(~F.col("_broken"))).alias("quarantined_rows")
    )
    first = F.min(LOAD).over(Window.partitionBy(*LISTING_MONTH))
    stored = stored_listing_months(spark, os.path.join(target, LISTING_MONTHS)).select(*LISTING_MONTH, LOAD)
    applied = stored.withColumn("_new", F.col(LOAD) == first).groupBy(LOAD).agg(
        F.count_if("_new").alias("new_listing_months"),
        F.count_if(~F.col("_new")).alias("redelivered_listing_months"),
        F.count_distinct("month_year").alias("mart_months"),
    )
    month = F.make_date(F.floor(F.col(LOAD) / 12).cast("int"), (F.col(LOAD) % 12 + 1).cast("int"), F.lit(1))
    counts = ["new_listing_months", "redelivered_listing_months", "mart_months"]
    return checked.join(applied, LOAD, "left").select(
        month.alias("delivery_month"), "rows", "quarantined_rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]
    )


def monthly_delivery_run(spark: SparkSession, rows: DataFrame, codes: DataFrame, target: str) -> DataFrame:
    """Applies all deliveries in ``rows``, oldest first, to the tables under ``target`` and returns their log."""
    for (number,) in sorted(rows.select(delivery_number()).distinct().collect()):
        apply_delivery(spark, rows, codes, number, target)
    return delivery_log(spark, rows, codes, target)


def late_file_restatement(rows: DataFrame) -> DataFrame:
    """District months as first reported and as they are now that files from ``late`` folders have come in.

    Both states of a listing-month come out of one aggregation, so rows are shuffled once.
    """
    late = F.concat(F.lit("/"), "source_file").contains("/late/")
    staged = rows.select(
        *staged_listing_columns(rows)[:-1], file_month("source_file").alias("month_year"), "loaded_at", late.alias("_late")
    )
    newest = version(staged.select(*MERGED_COLUMNS), LISTING_MONTH, "loaded_at")
    states = staged.groupBy(*LISTING_MONTH).agg(F.max(F.when(~F.col("_late"), newest)).alias("first"), F.max(newest).alias("now"))
    state = F.explode(F.array(*[F.struct(F.lit(s).alias("state"), F.col(s).alias("row")) for s in ("first", "now")]))
    current = states.select("month_year", state.alias("_s")).where("_s.row IS NOT NULL").select("month_year", "_s.state", "_s.row.*")
    measures = {
        "listings": F.lit(1),
        "active_listings": F.col("has_availability").cast("int"),
        "revenue": estimated_revenue(),
    }
    return current.groupBy("listing_neighbourhood", "month_year").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("state") == s, value)), F.lit(0)).alias(f"{s}_{name}")
            for name, value in measures.items()
            for s in ("first", "now")
        ]
    )


def landed_file_reconciliation(landed: DataFrame, rows: DataFrame) -> DataFrame:
    """Landed listing files against loaded rows: files without rows, and rows whose file isn't listed."""
    files = route_landed_files(landed).select("path", "input", "bytes")
    loaded = rows.groupBy(F.col("source_file").alias("path")).agg(
        F.count("*").alias("rows"),
        F.count_distinct("listing_id").alias("listings"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    status = F.when(F.col("rows").isNull(), "no_rows").when(F.col("bytes").isNull(), "not_in_manifest").otherwise("loaded")
    both = files.join(loaded, "path", "full").where((F.col("input") == "listings") | F.col("rows").isNotNull())
    return both.select(
        "path",
        status.alias("status"),
        "bytes",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("listings", F.lit(0)).alias("listings"),
        "first_loaded_at",
        "last_loaded_at",
    )
