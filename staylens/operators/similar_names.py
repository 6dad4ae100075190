"""Finds the listed names that misspelt ones most likely mean.

A listed name is cut into one part more than there may be wrong letters. However the errors fall, one
part is left whole, so only names that share such a letter group at nearly the same place are
compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cut(size: Column, part: Column, parts: int) -> Column:
    """Where a part of a name of this size starts, from 0."""
    return F.floor(part * size / F.lit(parts)).cast("int")


def closest_names(names: DataFrame, listed: DataFrame, most_edits: int = 2) -> DataFrame:
    """(name, suggestion, edits): the listed names that take the fewest edits, if these are ``most_edits`` or less.

    Both tables have a column ``name`` with different, non-empty texts. An edit inserts, deletes or replaces
    one character. Listed names with the same number of edits are all returned.
    """
    parts = most_edits + 1
    start, past = _cut(F.col("size"), F.col("part"), parts), _cut(F.col("size"), F.col("part") + 1, parts)
    each_part = F.explode(F.sequence(F.lit(0), F.lit(most_edits))).alias("part")
    groups = (
        listed.select(F.col("name").alias("suggestion"), F.length("name").alias("size"), each_part)
        .select("suggestion", "size", "part", F.substring("suggestion", start + 1, past - start).alias("letters"))
    )
    own = F.length("name")
    shifted = (
        names.select("name", F.explode(F.sequence(F.greatest(own - most_edits, F.lit(1)), own + most_edits)).alias("size"))
        .select("name", "size", each_part)
        .select("name", "size", "part", F.explode(F.sequence(F.lit(-most_edits), F.lit(most_edits))).alias("shift"))
        .where((start + F.col("shift") >= 0) & (past + F.col("shift") <= own))
        .select("name", "size", "part", F.substring("name", start + F.col("shift") + 1, past - start).alias("letters"))
        .distinct()
    )
    pairs = shifted.join(groups, ["size", "part", "letters"]).select("name", "suggestion").distinct()
    close = pairs.withColumn("edits", F.levenshtein("name", "suggestion").cast("bigint")).where(F.col("edits") <= most_edits)
    fewest = F.rank().over(Window.partitionBy("name").orderBy("edits"))
    return close.withColumn("_rank", fewest).where("_rank = 1").drop("_rank")
