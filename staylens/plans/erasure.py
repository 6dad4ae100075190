"""Erases hosts who ask for it from the stored listing tables and the district mart.

Staged rows and the fact are stored in groups of hosts, so an erasure rewrites only the groups of the hosts it
erases. The listing-months, the host dimension and the mart are built again from what is left: another
host's older delivery can become current, and changes between months shift.

A group is replaced from a complete copy of its remaining rows. An erasure that was stopped anywhere is
finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import month_label_to_date
from staylens.operators.latest import latest_per_key
from staylens.plans import marts, star
from staylens.plans.history import LISTING_MONTH, MERGED_COLUMNS
from staylens.plans.staging import staged_listing_columns
from staylens.sources.catalog import is_complete, store

STAGED, MERGED, HOSTS = "stage_listings", "merge_listing_corrections", "dim_host"
FACT, MART = "fact_listing_corrected", "dm_listing_neighbourhood_corrected"
TABLES = (STAGED, MERGED, HOSTS, FACT, MART)
REMAINING = "remaining_rows"
GROUP, GROUPS = "host_group", 64


def _host_group(host_id: str) -> Column:
    return F.pmod(F.xxhash64(host_id), F.lit(GROUPS)).cast("int")


def stored_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One of ``TABLES``; staged rows also hold ``loaded_at``, and they and the fact their host group."""
    return spark.read.parquet(f"{target}/{name}")


def _build_from_groups(spark: SparkSession, target: str) -> None:
    """Builds the tables whose rows depend on several hosts from the staged rows and the fact."""
    staged = stored_table(spark, target, STAGED)
    versions = staged.withColumn("month_year", month_label_to_date("month_year")).select(*MERGED_COLUMNS)
    store(latest_per_key(versions, LISTING_MONTH, "loaded_at"), f"{target}/{MERGED}")
    store(star.dim_host(staged), f"{target}/{HOSTS}")
    store(marts.dm_listing_neighbourhood(stored_table(spark, target, FACT), with_active_rate=True), f"{target}/{MART}")


def build_tables(rows: DataFrame, codes: DataFrame, target: str) -> None:
    """Builds all tables under ``target`` from the delivered rows, replacing earlier ones."""
    staged = rows.select(*staged_listing_columns(rows), "loaded_at", _host_group("host_id").alias(GROUP))
    store(staged.limit(0), f"{target}/{REMAINING}")
    # Spark splits the group of a host with very many rows.
    stored = store(staged.hint("rebalance", GROUP), f"{target}/{STAGED}", [GROUP])
    store(star.fact_listing_corrected(stored, codes, extra=(GROUP,)), f"{target}/{FACT}", [GROUP])
    _build_from_groups(rows.sparkSession, target)


def _replace_groups(rows: DataFrame, path: str, emptied: set) -> None:
    """Replaces the host groups that have rows, and those in ``emptied`` by nothing."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(GROUP).parquet(path)
    for group in emptied:
        rows.drop(GROUP).limit(0).write.mode("overwrite").parquet(f"{path}/{GROUP}={group}")


def _finish_stopped_erasure(spark: SparkSession, target: str) -> None:
    """Puts rows back that a stopped erasure had copied and may have been about to replace."""
    if is_complete(spark, f"{target}/{REMAINING}"):
        _replace_groups(stored_table(spark, target, REMAINING), f"{target}/{STAGED}", set())


def _rows(spark: SparkSession, target: str, name: str) -> int:
    """Rows of a stored table, none if a stopped erasure was just replacing it."""
    return stored_table(spark, target, name).count() if is_complete(spark, f"{target}/{name}") else 0


def erase_hosts(spark: SparkSession, codes: DataFrame, target: str, host_ids: list) -> DataFrame:
    """Erases hosts from every table under ``target``; returns each table's rows before and after.

    Afterwards the tables are as if these hosts' rows had never been delivered. Rows without a host stay.
    """
    _finish_stopped_erasure(spark, target)
    before = {name: _rows(spark, target, name) for name in TABLES}
    hosts = spark.createDataFrame([(h,) for h in host_ids], "host_id bigint")
    groups = {r[0] for r in hosts.select(_host_group("host_id")).distinct().collect()}

    touched = stored_table(spark, target, STAGED).where(F.col(GROUP).isin(list(groups)))
    kept = touched.where(F.col("host_id").isNull() | ~F.col("host_id").isin(host_ids))
    remaining = store(kept, f"{target}/{REMAINING}")
    emptied = groups - {r[0] for r in remaining.select(GROUP).distinct().collect()}
    _replace_groups(remaining, f"{target}/{STAGED}", emptied)
    _replace_groups(star.fact_listing_corrected(remaining, codes, extra=(GROUP,)), f"{target}/{FACT}", emptied)
    _build_from_groups(spark, target)
    store(touched.limit(0), f"{target}/{REMAINING}")

    counts = [(name, before[name], _rows(spark, target, name)) for name in TABLES]
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")
