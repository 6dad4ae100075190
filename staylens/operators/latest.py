"""Latest version per key, and change tables that hold every load's rows until they are read.

An upsert adds its rows with ``store_changes``; readers take ``latest_per_key`` of
``stored_changes``. No load rewrites what an earlier one stored.

``latest_per_key`` keeps, for every key, the row with the greatest ordering
column. It is an aggregation (``max`` over a struct led by the ordering
column), so a key's versions are never gathered into one list. Spark sorts the
rows for it, so they are dealt by key first: a task then sorts one shuffle
partition, not all it reads. Ties on the ordering column are broken by the
remaining columns, which makes the result deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD = "_load"


def version(df: DataFrame, keys: list, order: str) -> Column:
    """A row's columns but for ``keys``, led by ``order``; the latest version of a key is the greatest."""
    return F.struct(order, *[c for c in df.columns if c not in keys and c != order])


def latest_per_key(df: DataFrame, keys: list, order: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` value."""
    latest = df.repartition(*keys).groupBy(*keys).agg(F.max(version(df, keys, order)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def store_changes(changes: DataFrame, path: str, partition: str, load: int) -> None:
    """Adds one load's rows to the change table at ``path``, in folders of their own.

    Storing the same load again replaces only what that load stored before, so a
    load that was stopped halfway is repaired by running it again.
    """
    (
        changes.withColumn(LOAD, F.lit(load).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition, LOAD)
        .parquet(path)
    )


def stored_changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every stored row with the load it came in; ``schema`` is that of the stored changes."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(LOAD, T.LongType())])).parquet(path)
