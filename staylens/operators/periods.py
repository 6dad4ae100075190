"""Joins rows with the period that held at their date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_periods(versions: DataFrame, key: str, since: str) -> DataFrame:
    """Adds ``valid_from`` and ``valid_to`` to versions of a key that each hold until the next one starts."""
    following = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    return versions.withColumns({"valid_from": F.col(since), "valid_to": following}).drop(since)


def join_period(rows: DataFrame, periods: DataFrame, key: str, at: str) -> DataFrame:
    """Adds the columns of the period of ``key`` that holds at the date ``at``, NULL where there is none.

    ``periods`` has the key, ``valid_from``, ``valid_to`` (exclusive, NULL while it lasts) and the columns to add.
    Periods of a key don't overlap, so every row stays one row. Both sides are joined by key and
    calendar month, so that the rows of one key are spread over its months.
    """
    last = rows.agg(F.max(at)).first()[0]
    begun = periods.where(F.col("valid_from") <= F.lit(last).cast("date"))
    until = F.least(F.coalesce(F.date_sub("valid_to", 1), F.lit(last)), F.lit(last)).cast("date")
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc(until, "month"), F.expr("INTERVAL 1 MONTH"))
    pieces = begun.withColumn("_month", F.explode(months)).withColumnRenamed(key, "_key")
    same = (F.col(key) == F.col("_key")) & (F.trunc(at, "month") == F.col("_month"))
    holds = (F.col(at) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    return rows.join(pieces, same & holds, "left").drop("_key", "_month", "valid_from", "valid_to")
