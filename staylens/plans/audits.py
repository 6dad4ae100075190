"""Key audits: declared primary and foreign keys are reported against the data, never enforced, and real keys are found.

Every count is an aggregation over the key column (or an anti-join against
the distinct target keys), so the audits scale with the tables. A fact in
weighted form counts each row ``_copies`` times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.unique_sets import smallest_keys
from staylens.plans.star import copies
from staylens.schemas import FOREIGN_KEYS, PRIMARY_KEYS


def primary_key_report(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row: table rows, NULL keys, values on two or more rows, and surplus rows."""
    per_value = df.groupBy(key).agg(F.sum(copies(df)).alias("_n"))
    return per_value.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") >= 2)).alias("duplicated_values"),
        F.count(key).alias("_distinct"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        "rows",
        "null_keys",
        "duplicated_values",
        (F.col("rows") - F.col("null_keys") - F.col("_distinct")).cast("bigint").alias("surplus_rows"),
    )


def audit_primary_keys(tables: dict) -> DataFrame:
    """Reports the seven declared primary keys over ``tables`` ({name: DataFrame})."""
    return reduce(DataFrame.unionByName, [primary_key_report(tables[t], t, k) for t, k in PRIMARY_KEYS])


def foreign_key_report(fact: DataFrame, column: str, target: DataFrame, target_table: str, target_column: str) -> DataFrame:
    """One row: fact rows with a NULL key, and rows whose key matches no target value."""
    counted = fact.groupBy(F.col(column).alias("_key")).agg(F.sum(copies(fact)).alias("_w"))
    keys = target.where(F.col(target_column).isNotNull()).select(F.col(target_column).alias("_target")).distinct()
    # Both sides have one row per key, however often the fact repeats it.
    matched = counted.join(keys, F.col("_key") == F.col("_target"), "left")
    name = f"fact_listing.{column}->{target_table}.{target_column}"
    return matched.agg(
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_w"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(
            F.sum(F.when(F.col("_key").isNotNull() & F.col("_target").isNull(), F.col("_w"))), F.lit(0)
        ).cast("bigint").alias("orphan_rows"),
    ).select(F.lit(name).alias("fk_name"), "null_rows", "orphan_rows")


def audit_foreign_keys(fact: DataFrame, dims: dict) -> DataFrame:
    """Reports the six declared foreign keys of the fact against ``dims`` ({name: DataFrame})."""
    return reduce(
        DataFrame.unionByName,
        [foreign_key_report(fact, col, dims[t], t, tc) for col, t, tc in FOREIGN_KEYS],
    )


def discover_keys(tables: dict, max_columns: int = 3) -> DataFrame:
    """The smallest column sets that identify a row in each of ``tables`` ({name: DataFrame}).

    Exact repeats count as one row and NULL equals NULL. Every table is read several times.
    """
    found = []
    for name, rows in tables.items():
        nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in rows.columns]).first()
        found += [(name, key, any(nulls[c] for c in key)) for key in smallest_keys(rows, max_columns)]
    return rows.sparkSession.createDataFrame(found, "table_name string, key_columns array<string>, has_nulls boolean")
