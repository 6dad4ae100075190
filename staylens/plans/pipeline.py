"""Refresh jobs: rebuild the reference data, the listing star schema and marts, or only
the fact months that new files touched.

Each job replaces what it publishes (never appends), so a rerun on the same
input gives identical tables. Job results are small DataFrames of row counts
read back from the stored tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import file_month, file_month_label
from staylens.plans import marts, quality, staging, star
from staylens.schemas import PROPERTY_ATTRIBUTES
from staylens.sources.catalog import layer_namespaces, replace_table, store
from staylens.sources.files import read_reference_csv

# The first three are published by every refresh, the others by jobs of their own.
MARTS = (
    "dm_listing_neighbourhood", "dm_property_type", "dm_host_neighbourhood",
    "dm_listing_neighbourhood_corrected", "dm_host_neighbourhood_corrected", "dm_kpi_subtotals", "dm_booked_stays",
)


def _counts(spark: SparkSession, tables: dict) -> DataFrame:
    parts = [
        spark.table(qualified).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, qualified in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def by_month(rows: DataFrame) -> DataFrame:
    """Brings a month's rows together before they are stored by month; Spark splits large months."""
    return rows.hint("rebalance", "month_year")


def refresh_reference_data(
    spark: SparkSession,
    lga_codes: DataFrame,
    lga_suburbs: DataFrame,
    census_population: DataFrame,
    census_medians: DataFrame,
    root: str,
    prefix: str = "",
) -> DataFrame:
    """Stages the geography and census inputs and publishes their three dimensions.

    Returns (table_name, rows) for dim_lga_suburb, dim_census_population and
    dim_census_medians. Declared keys are reported by the key audit, not
    enforced here.
    """
    ns = layer_namespaces(spark, root, prefix)
    stg, wh = ns["staging"], ns["warehouse"]
    staged = {
        "lga_codes": staging.stage_lga_codes(lga_codes),
        "lga_suburbs": staging.stage_lga_suburbs(lga_suburbs),
        "census_population": staging.stage_census_population(census_population),
        "census_medians": staging.stage_census_medians(census_medians),
    }
    for name, df in staged.items():
        replace_table(df, f"{stg}.{name}")
    codes, suburbs = spark.table(f"{stg}.lga_codes"), spark.table(f"{stg}.lga_suburbs")
    replace_table(star.dim_lga_suburb(codes, suburbs), f"{wh}.dim_lga_suburb")
    replace_table(star.dim_census_population(spark.table(f"{stg}.census_population")), f"{wh}.dim_census_population")
    replace_table(star.dim_census_medians(spark.table(f"{stg}.census_medians")), f"{wh}.dim_census_medians")
    return _counts(
        spark,
        {n: f"{wh}.{n}" for n in ("dim_lga_suburb", "dim_census_population", "dim_census_medians")},
    )


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column of a staged reference table: rows, NULLs, distinct values and, of numbers, the total."""
    # A row that counts for nothing keeps the columns of an empty table in the result.
    nothing = table.sparkSession.range(1).select(F.lit(0).alias("_row"))
    rows = table.withColumn("_row", F.lit(1)).unionByName(nothing, allowMissingColumns=True)
    cells = ", ".join(
        f"'{c}', CAST({c} AS string), CAST({'NULL' if kind == 'string' else c} AS decimal(38, 0))" for c, kind in table.dtypes
    )
    long = rows.selectExpr("_row", f"stack({len(table.columns)}, {cells}) AS (column_name, _text, _number)")
    return long.groupBy("column_name").agg(
        F.sum("_row").alias("rows"),
        (F.sum("_row") - F.count("_text")).alias("nulls"),
        F.count_distinct("_text").alias("distinct_values"),
        F.sum("_number").cast("decimal(38,0)").alias("total"),
    ).select(F.lit(name).alias("input"), "*")


def load_reference_files(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Stages the landed geography and census CSV files as tables under ``target``, replacing earlier ones.

    Returns a profile of every staged column. A census figure that is neither a null token nor a
    number stops the load.
    """
    stages = {
        "lga_codes": staging.stage_lga_codes,
        "lga_suburbs": staging.stage_lga_suburbs,
        "census_population": staging.stage_census_population,
        "census_medians": staging.stage_census_medians,
    }
    raw = read_reference_csv(spark, landing)
    stored = {name: store(stage(raw[name]), os.path.join(target, name)) for name, stage in stages.items()}
    return reduce(DataFrame.unionByName, [column_profile(table, name) for name, table in stored.items()])


def refresh_listings(spark: SparkSession, listing_rows: DataFrame, root: str, prefix: str = "") -> DataFrame:
    """Rebuilds staged listings, the host, review and property dimensions, the fact and the marts.

    Staged listings are written once and every later table reads them back.
    The fact is stored partitioned by month. The marts are stored as tables
    named dm_listing_neighbourhood, dm_property_type (one row per combination
    and month) and dm_host_neighbourhood; they compute the suburb-repeated
    fact's measures from the staged rows and the geography with copy counts,
    which gives the same rows without reading the repeats.
    Fails at once if the geography dimension has not been published.
    """
    ns = layer_namespaces(spark, root, prefix)
    stg, wh = ns["staging"], ns["warehouse"]
    geo_name = f"{wh}.dim_lga_suburb"
    if not spark.catalog.tableExists(geo_name):
        raise RuntimeError(f"{geo_name} is missing; run refresh_reference_data first")
    geo = spark.table(geo_name)

    replace_table(by_month(staging.stage_listings(listing_rows)), f"{stg}.stage_listings", partition_by=["month_year"])
    staged = spark.table(f"{stg}.stage_listings")
    replace_table(star.dim_host(staged), f"{wh}.dim_host")
    replace_table(star.dim_review(staged), f"{wh}.dim_review")
    replace_table(star.dim_property(staged), f"{wh}.dim_property")
    replace_table(star.fact_listing(staged, geo), f"{wh}.fact_listing", partition_by=["month_year"])

    weighted = star.fact_listing_weighted(staged, geo, extra=("host_neighbourhood",))
    codes_name = f"{stg}.lga_codes"
    codes = spark.table(codes_name) if spark.catalog.tableExists(codes_name) else geo.select("lga_code", "lga_name")
    corrected = star.fact_listing_corrected(staged, codes, extra=tuple(PROPERTY_ATTRIBUTES))
    published = {
        "dm_listing_neighbourhood": marts.dm_listing_neighbourhood(weighted),
        "dm_host_neighbourhood": marts.dm_host_neighbourhood(weighted, spark.table(f"{wh}.dim_host"), geo),
        "dm_property_type": marts.dm_property_type_corrected(corrected),
    }
    for name, mart in published.items():
        replace_table(mart, f"{ns['datamart']}.{name}")
    tables = {
        "stage_listings": f"{stg}.stage_listings",
        "dim_host": f"{wh}.dim_host",
        "dim_review": f"{wh}.dim_review",
        "dim_property": f"{wh}.dim_property",
        "fact_listing": f"{wh}.fact_listing",
    }
    return _counts(spark, tables)


def publish_mart(mart: DataFrame, name: str, root: str, prefix: str = "") -> DataFrame:
    """Stores a mart under its name, replacing earlier contents, and returns the stored rows in its order."""
    if name not in MARTS:
        raise ValueError(f"{name} is not the name of a mart; choose one of {', '.join(MARTS)}")
    datamart = layer_namespaces(mart.sparkSession, root, prefix)["datamart"]
    # A mart has a row for each group and month, so one file holds it and keeps its order. Its rows
    # are stored first, as one task would compute them all otherwise.
    replace_table(mart.checkpoint().coalesce(1), f"{datamart}.{name}")
    return mart.sparkSession.table(f"{datamart}.{name}")


def read_mart(spark: SparkSession, root: str, name: str = MARTS[0]) -> DataFrame:
    """A mart as it was last published under ``root``, in any later session."""
    if name not in MARTS:
        raise ValueError(f"{name} is not a published mart; choose one of {', '.join(MARTS)}")
    return spark.read.parquet(f"{root}/datamart/{name}")


def quarantine_listings(listing_rows: DataFrame, codes: DataFrame, root: str) -> DataFrame:
    """Stores rule-breaking rows under ``root`` as quarantined_rows and the others as clean_listings.

    Returns the quarantined rows, one for each rule that a row breaks.
    """
    flagged = quality.flagged_deliveries(listing_rows, codes).persist(StorageLevel.DISK_ONLY)
    quarantined, clean = quality.split_flagged(flagged)
    store(by_month(clean), os.path.join(root, "clean_listings"), ["month_year"])
    stored = store(quarantined, os.path.join(root, "quarantined_rows"))
    flagged.unpersist()
    return stored


def new_fact_months(listing_rows: DataFrame, since) -> list:
    """The file months (first days) that have rows landed after ``since``; a short list."""
    months = (
        listing_rows.where(F.col("loaded_at") > F.lit(since).cast("timestamp"))
        .select(file_month("source_file").alias("m"))
        .distinct()
        .collect()
    )
    return sorted(r.m for r in months)


def refresh_fact_months(
    spark: SparkSession, listing_rows: DataFrame, codes: DataFrame, fact_path: str, since
) -> DataFrame:
    """Rebuilds only the month partitions of the stored corrected fact that rows landed
    after ``since`` touch, from all rows of those months; other months are not rewritten.

    Each touched month is recomputed whole and written with dynamic partition
    overwrite, so a rerun, or a restart after a stop, leaves the same table.
    Returns (month_year, rows) for the rebuilt months.
    """
    months = new_fact_months(listing_rows, since)
    if not months:
        return spark.createDataFrame([], "month_year date, rows bigint")
    labels = [m.strftime("%m-%Y") for m in months]
    touched = listing_rows.where(file_month_label("source_file").isin(labels))
    fact = star.fact_listing_corrected(staging.stage_listings(touched), codes)
    (
        fact.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_year")
        .parquet(fact_path)
    )
    stored = spark.read.parquet(fact_path)
    return (
        stored.where(F.col("month_year").isin(months))
        .groupBy("month_year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def write_fact(fact: DataFrame, fact_path: str) -> None:
    """Stores a fact partitioned by month, replacing the whole table."""
    fact.write.mode("overwrite").partitionBy("month_year").parquet(fact_path)


def warehouse_root(work_dir: str) -> str:
    return os.path.join(work_dir, "warehouse")
