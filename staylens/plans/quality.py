"""Data-quality checks on delivered rows and reference data.

Rules are column predicates evaluated once per distinct delivered row (with
its copy count), so repeated rows never need a self-join, and every check is
one or two aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import file_month, strip_prefix
from staylens.operators.components import connected_components
from staylens.plans.staging import staged_listing_columns
from staylens.schemas import HOST_ATTRIBUTES, LISTING_SOURCE_COLUMNS

ROW_RULES = [
    "unknown_district",
    "flag_missing",
    "availability_out_of_range",
    "price_missing_or_negative",
    "host_missing",
]
QUALITY_RULES = ROW_RULES + ["repeated_row", "superseded"]


def _known_names(codes: DataFrame) -> DataFrame:
    return codes.where(F.col("lga_name").isNotNull()).select(F.lower("lga_name").alias("_known")).distinct()


def _row_rule_flags(staged: DataFrame, codes: DataFrame) -> DataFrame:
    """Staged rows with one boolean column per row rule."""
    with_known = staged.join(
        _known_names(codes),
        F.lower(staged["listing_neighbourhood"]) == F.col("_known"),
        "left",
    )
    avail = F.col("availability_30")
    return with_known.select(
        *staged.columns,
        F.col("_known").isNull().alias("unknown_district"),
        F.col("has_availability").isNull().alias("flag_missing"),
        (avail.isNull() | (avail < 0) | (avail > 30)).alias("availability_out_of_range"),
        (F.col("price").isNull() | (F.col("price") < 0)).alias("price_missing_or_negative"),
        F.col("host_id").isNull().alias("host_missing"),
    )


def distinct_deliveries(rows: DataFrame) -> DataFrame:
    """One row per distinct delivered row (every column, landing time and file included),
    typed as staged, with ``_copies`` = how often it was delivered.

    Rows are first hash-partitioned by listing and file month, so the
    distinct and any later window over (listing, month) share one shuffle.
    """
    typed = rows.select(
        *staged_listing_columns(rows)[:-1],
        file_month("source_file").alias("month_year"),
        "source_file",
        "loaded_at",
    )
    cols = typed.columns
    return typed.repartition("listing_id", "month_year").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))


def _superseded(distinct_rows: DataFrame) -> Column:
    latest = F.max("loaded_at").over(Window.partitionBy("listing_id", "month_year"))
    return F.col("loaded_at") < latest


def listing_quality_report(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows breaking each rule the marts rely on; every rule is listed, zero or not."""
    d = distinct_deliveries(rows)
    flagged = _row_rule_flags(d, codes).withColumn("superseded", _superseded(d))
    copies = F.col("_copies")
    sums = flagged.agg(
        *[F.sum(F.when(F.col(r), copies).otherwise(0)).alias(r) for r in ROW_RULES],
        F.sum(copies - 1).alias("repeated_row"),
        F.count_if(F.col("superseded")).alias("superseded"),
    )
    stacked = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("rows")) for r in QUALITY_RULES]
    )
    return sums.select(F.inline(stacked))


def checked_deliveries(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct delivered rows with their copy count and ``_broken``: whether they break a row rule."""
    flagged = _row_rule_flags(distinct_deliveries(rows), codes)
    return flagged.withColumn("_broken", F.greatest(*[F.col(r) for r in ROW_RULES])).drop(*ROW_RULES)


def flagged_deliveries(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct delivered rows with their copy count and a flag for each row rule."""
    return _row_rule_flags(distinct_deliveries(rows), codes)


def quarantine_listing_rows(rows: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined, clean) as in ``split_flagged``; to store both, keep the flagged rows in between."""
    return split_flagged(flagged_deliveries(rows, codes))


def split_flagged(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined, clean) of ``flagged_deliveries``: one quarantined row per (delivered row, broken rule), and the
    clean rows, once each, that break no rule.

    For ``repeated_row`` every copy but one is quarantined; the kept copy is
    judged by the other rules like any row.
    """
    times = {r: F.when(F.col(r), F.col("_copies")) for r in ROW_RULES}
    times["repeated_row"] = F.when(F.col("_copies") > 1, F.col("_copies") - 1)
    broken = F.flatten(F.array(*[F.array_repeat(F.lit(r), F.coalesce(n, F.lit(0)).cast("int")) for r, n in times.items()]))
    quarantined = flagged.select("listing_id", "month_year", "source_file", "loaded_at", F.explode(broken).alias("rule"))
    clean = flagged.where(~F.greatest(*[F.col(r) for r in ROW_RULES])).drop("_copies", *ROW_RULES)
    return quarantined, clean


def listing_month_versions(rows: DataFrame) -> DataFrame:
    """Listing-months delivered more than once with differing content."""
    typed = rows.select(
        *staged_listing_columns(rows)[:-1],
        file_month("source_file").alias("month_year"),
        "loaded_at",
    )
    content = F.struct(*[F.col(c) for c in LISTING_SOURCE_COLUMNS])
    # Dealt by key first, so that counting the distinct versions doesn't shuffle the rows again.
    g = typed.repartition("listing_id", "month_year").groupBy("listing_id", "month_year").agg(
        F.count_distinct(content).alias("versions"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.coalesce(F.min("price") < F.max("price"), F.lit(False)).alias("price_changed"),
    )
    return g.where(F.col("versions") >= 2)


def listing_month_versions_detail(rows: DataFrame) -> DataFrame:
    """Every version of the listing-months that ``listing_month_versions`` counts, with the columns that changed.

    A version is compared with the one first loaded before it. Versions first loaded at the same time
    share a number and predecessors; of several predecessors, a column counts that differs from any.
    """
    content = LISTING_SOURCE_COLUMNS[1:]
    month = ["listing_id", "month_year"]
    versions = distinct_deliveries(rows).groupBy(*month, *content).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum("_copies").alias("deliveries"),
    )
    all_versions = Window.partitionBy(*month)
    by_load = all_versions.orderBy(F.unix_micros("first_loaded_at"))
    earlier = F.collect_list(F.struct("first_loaded_at", *content)).over(by_load.rangeBetween(Window.unboundedPreceding, -1))
    latest = F.filter("_earlier", lambda x: x["first_loaded_at"] == F.array_max(F.transform("_earlier", lambda y: y["first_loaded_at"])))

    def changed(name: str) -> Column:
        return F.when(F.exists("_before", lambda x: ~x[name].eqNullSafe(F.col(name))), F.lit(name))

    return (
        versions.withColumn("_versions", F.count("*").over(all_versions))
        .withColumn("version", F.rank().over(by_load).cast("bigint"))
        .withColumn("is_current", F.col("last_loaded_at") == F.max("last_loaded_at").over(all_versions))
        .where(F.col("_versions") >= 2)
        .withColumn("_earlier", earlier)
        .withColumn("_before", latest)
        .withColumn("changed_columns", F.array_compact(F.array(*map(changed, content))))
        .select(*month, "version", "first_loaded_at", "last_loaded_at", "deliveries", "is_current", "changed_columns", *content)
    )


def unmatched_listing_districts(staged: DataFrame, codes: DataFrame) -> DataFrame:
    """District names on listing rows that the code list does not know, with their volume."""
    rows = staged.where(F.col("listing_neighbourhood").isNotNull())
    unknown = rows.join(
        _known_names(codes),
        F.lower(rows["listing_neighbourhood"]) == F.col("_known"),
        "left_anti",
    )
    month = F.to_date(F.col("month_year"), "MM-yyyy")
    return unknown.groupBy("listing_neighbourhood").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("listing_id").alias("listings"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
    )


def suburb_name_conflicts(suburbs: DataFrame) -> DataFrame:
    """Suburb names (lower case) that belong to two or more districts."""
    pairs = (
        suburbs.where(F.col("suburb_name").isNotNull() & F.col("lga_name").isNotNull())
        .select(F.lower("suburb_name").alias("suburb"), F.lower("lga_name").alias("_district"))
        .distinct()
    )
    g = pairs.groupBy("suburb").agg(
        F.count(F.lit(1)).alias("districts"),
        F.array_join(F.array_sort(F.collect_list("_district")), " | ").alias("district_list"),
    )
    return g.where(F.col("districts") >= 2)


def census_coverage_gaps(codes: DataFrame, population: DataFrame, medians: DataFrame) -> DataFrame:
    """District codes missing from the code list or either census table."""
    listed = codes.where(F.col("lga_code").isNotNull()).select(
        F.col("lga_code").alias("code"), F.lit(1).alias("src"), "lga_name"
    )
    pop = population.select(strip_prefix("lga_code").alias("code"), F.lit(2).alias("src"), F.lit(None).cast("string").alias("lga_name"))
    med = medians.select(strip_prefix("lga_code").alias("code"), F.lit(3).alias("src"), F.lit(None).cast("string").alias("lga_name"))
    g = listed.unionByName(pop).unionByName(med).groupBy("code").agg(
        F.max(F.col("src") == 1).alias("in_code_list"),
        F.max(F.col("src") == 2).alias("in_population"),
        F.max(F.col("src") == 3).alias("in_medians"),
        F.min("lga_name").alias("lga_name"),
    )
    return g.where(~(F.col("in_code_list") & F.col("in_population") & F.col("in_medians")))


def host_identity_conflicts(staged: DataFrame) -> DataFrame:
    """Host attribute tuples shared by several host ids, which the host dimension merges."""
    return (
        staged.where(F.col("host_id").isNotNull())
        .groupBy(*HOST_ATTRIBUTES)
        .agg(F.count_distinct("host_id").alias("host_ids"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("host_ids") >= 2)
    )


def host_entity_clusters(staged: DataFrame) -> DataFrame:
    """Host ids linked through shared (name, join date, home suburb), grouped into clusters.

    Only fully known tuples link hosts. One row per host id in a cluster of
    two or more ids: the cluster's smallest host id and its size.
    """
    known = staged.where(
        F.col("host_id").isNotNull() & F.col("host_name").isNotNull() & F.col("host_since").isNotNull()
        & F.col("host_neighbourhood").isNotNull()
    )
    shared = (
        known.groupBy(*HOST_ATTRIBUTES)
        .agg(F.count_distinct("host_id").alias("_ids"))
        .where(F.col("_ids") >= 2)
        .drop("_ids")
    )
    memberships = known.join(shared, HOST_ATTRIBUTES, "left_semi").select(
        "host_id", F.struct(*HOST_ATTRIBUTES).alias("_tuple")
    )
    components = connected_components(memberships, "host_id", "_tuple")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        "host_id", F.col("component").alias("cluster_id"), "cluster_size"
    )
