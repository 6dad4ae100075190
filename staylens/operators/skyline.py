"""Keeps the rows that no other row beats in two measures at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unbeaten(rows: DataFrame, within: str, first: str, second: str) -> DataFrame:
    """Rows for which no other row of the same ``within`` is as high in both measures and higher in one.

    ``first`` is a whole number. Rows that are equal in both measures stay together.
    """
    equal = Window.partitionBy(within, first)
    higher = Window.partitionBy(within).orderBy(-F.col(first)).rangeBetween(Window.unboundedPreceding, -1)
    best = rows.withColumn("_equal", F.max(second).over(equal)).where(F.col(second) == F.col("_equal"))
    beaten_by = best.withColumn("_higher", F.max(second).over(higher))
    return beaten_by.where(F.col("_higher").isNull() | (F.col(second) > F.col("_higher"))).drop("_equal", "_higher")
