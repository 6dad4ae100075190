"""Stored summaries of a district's hosts per month, which answer questions about any months together.

A summary is a theta sketch: summaries can be united, and a host in several of them still counts once. Each
load adds its own summaries, so new months and late files are added without reading earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.latest import LOAD, store_changes

SPANS = (1, 3, 6, 12)
# Exact up to 2**14 hosts; beyond, one estimate in a hundred million is off by more than 5 percent.
LOG_ENTRIES = 14


def add_host_summaries(staged: DataFrame, table: str, load: int) -> None:
    """Summarises staged rows (listing_neighbourhood, month_year, host_id) into the table; ``load`` numbers the delivery."""
    hosts = F.theta_sketch_agg("host_id", LOG_ENTRIES).alias("hosts")
    store_changes(staged.groupBy("listing_neighbourhood", "month_year").agg(hosts), table, "month_year", load)


def rolling_distinct_hosts(spark: SparkSession, table: str, spans: tuple = SPANS) -> DataFrame:
    """Distinct hosts per district over the last ``spans`` months up to each month, from the stored summaries alone."""
    stored = spark.read.schema(f"listing_neighbourhood string, hosts binary, month_year date, {LOAD} bigint").parquet(table)
    months = stored.select(F.col("month_year").alias("last_month")).distinct()
    ends = F.explode(F.array(*[F.struct(F.lit(span).alias("months"), F.lit(i).alias("later")) for span in spans for i in range(span)]))
    return (
        stored.withColumn("_in", ends)
        .select("listing_neighbourhood", "hosts", F.add_months("month_year", F.col("_in.later")).alias("last_month"), "_in.months")
        .join(months, "last_month", "left_semi")
        .groupBy("listing_neighbourhood", "last_month", F.col("months").cast("bigint").alias("months"))
        .agg(F.round(F.theta_sketch_estimate(F.theta_union_agg("hosts", LOG_ENTRIES))).cast("bigint").alias("approx_hosts"))
    )
