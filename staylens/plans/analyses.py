"""Business analyses over the fact: revenue rankings, best listing types, host portfolios,
mortgage coverage, district age profiles and home-district shares.

Values that an analyst used to copy by hand between statements (the latest
month, the best and worst district) are computed in the plan: the latest
month is a scalar subquery, which Spark evaluates once and inlines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import estimated_revenue, stays
from staylens.plans.marts import weighted_avg
from staylens.plans.star import COPIES, copies, expand_copies
from staylens.schemas import AGE_BANDS, PROPERTY_ATTRIBUTES


def latest_month(fact: DataFrame) -> DataFrame:
    """One row: the latest snapshot month of the fact."""
    return fact.agg(F.max("month_year").alias("latest_month"))


def latest_month_value(fact: DataFrame) -> Column:
    """The latest snapshot month as a scalar subquery column."""
    return latest_month(fact).scalar()


def _anchor(fact: DataFrame, anchor) -> Column:
    if anchor is None:
        return latest_month_value(fact)
    return F.lit(anchor).cast("date") if not isinstance(anchor, Column) else anchor


def trailing_year(fact: DataFrame, anchor=None) -> Column:
    """Months strictly after ``anchor`` minus twelve months (default anchor: latest month)."""
    return F.col("month_year") > F.add_months(_anchor(fact, anchor), -12)


def neighbourhood_revenue_ranking(fact: DataFrame, anchor=None) -> DataFrame:
    """Mean estimated revenue per fact row of each district over the trailing year, best first."""
    return (
        fact.where(trailing_year(fact, anchor))
        .groupBy("listing_neighbourhood")
        .agg(weighted_avg(estimated_revenue(), copies(fact)).alias("estimated_revenue"))
        .orderBy(F.desc_nulls_first("estimated_revenue"), F.asc_nulls_last("listing_neighbourhood"))
    )


def neighbourhood_revenue_ranking_corrected(fact: DataFrame, anchor=None) -> DataFrame:
    """Mean estimated revenue per active listing-month of each district over the trailing year."""
    return (
        fact.where(F.col("has_availability") & trailing_year(fact, anchor))
        .groupBy("listing_neighbourhood")
        .agg(
            F.avg(estimated_revenue()).alias("estimated_revenue"),
            F.count(F.lit(1)).alias("active_rows"),
        )
        .orderBy(F.desc_nulls_last("estimated_revenue"), F.asc_nulls_last("listing_neighbourhood"))
    )


def top_districts(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k named districts with the highest mean estimated revenue, ties by name.

    The aggregate has one row per district, so the top-k is a
    TakeOrderedAndProject over a small input, and the result joins back by
    broadcast.
    """
    return (
        fact.where(F.col("listing_neighbourhood").isNotNull())
        .groupBy("listing_neighbourhood")
        .agg(weighted_avg(estimated_revenue(), copies(fact)).alias("_score"))
        .orderBy(F.desc_nulls_last("_score"), F.asc("listing_neighbourhood"))
        .limit(k)
        .select("listing_neighbourhood")
    )


def _in_top_districts(fact: DataFrame, k: int) -> DataFrame:
    return fact.join(F.broadcast(top_districts(fact, k)), "listing_neighbourhood", "left_semi")


def _combination_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("listing_neighbourhood", *PROPERTY_ATTRIBUTES).agg(
        F.max(stays()).cast("bigint").alias("highest_stay"),
        weighted_avg(estimated_revenue(), copies(rows)).alias("revenue"),
    )


def _rank_first(df: DataFrame, part: str, score: Column, nulls_first: bool) -> DataFrame:
    order = score.desc_nulls_first() if nulls_first else score.desc_nulls_last()
    ranked = df.withColumn("_rk", F.rank().over(Window.partitionBy(part).orderBy(order)))
    ranked = ranked.where(F.col("_rk") == 1)
    if not nulls_first:
        ranked = ranked.where(score.isNotNull())
    return ranked.drop("_rk")


def best_listing_type(fact: DataFrame, k: int = 5) -> DataFrame:
    """Within the top-k districts, the combinations with the most stays, then best revenue per guest.

    ``fact`` also holds the property attributes, here and in the next three functions.
    The column named ``revenue`` holds the guest count; ``best_listing_type_corrected`` has both.
    """
    rows = _in_top_districts(fact, k)
    stats = _combination_stats(rows).withColumn(
        "revenue_per_person", F.try_divide(F.col("revenue"), F.col("accommodates"))
    )
    first = _rank_first(stats, "listing_neighbourhood", F.col("highest_stay"), nulls_first=True)
    best = _rank_first(first, "listing_neighbourhood", F.col("revenue_per_person"), nulls_first=True)
    return best.select(
        "listing_neighbourhood",
        "property_type",
        "room_type",
        F.col("accommodates").alias("revenue"),
        "revenue_per_person",
        F.lit(1).cast("bigint").alias("frk"),
    )


def best_listing_type_corrected(fact: DataFrame, k: int = 5) -> DataFrame:
    """Top-k districts by revenue per active listing-month; there, the combinations with the
    greatest highest stay and then the greatest revenue per guest (ties kept, NULL never greatest)."""
    active = fact.where(F.col("has_availability"))
    rows = _in_top_districts(active, k)
    stats = _combination_stats(rows).withColumn(
        "revenue_per_person", F.try_divide(F.col("revenue"), F.col("accommodates"))
    )
    first = _rank_first(stats, "listing_neighbourhood", F.col("highest_stay"), nulls_first=False)
    best = _rank_first(first, "listing_neighbourhood", F.col("revenue_per_person"), nulls_first=False)
    return best.select(
        "listing_neighbourhood",
        *PROPERTY_ATTRIBUTES,
        "highest_stay",
        "revenue",
        "revenue_per_person",
    )


def listing_type_stay_ranking(fact: DataFrame, k: int = 5) -> DataFrame:
    """Every combination of the top-k districts with its highest stay and rank (NULL ranks first)."""
    rows = _in_top_districts(fact, k)
    stats = _combination_stats(rows)
    w = Window.partitionBy("listing_neighbourhood").orderBy(F.col("highest_stay").desc_nulls_first())
    return stats.select(
        "listing_neighbourhood",
        *PROPERTY_ATTRIBUTES,
        "highest_stay",
        F.rank().over(w).cast("bigint").alias("rk"),
    )


def top_neighbourhood_listings(fact: DataFrame, k: int = 5) -> DataFrame:
    """All fact rows of the top-k districts with their property attributes."""
    return expand_copies(_in_top_districts(fact, k)).select(*[c for c in fact.columns if c != COPIES])


# Host portfolios ------------------------------------------------------------

PORTFOLIO_LABELS = [
    "All Distinct Host",
    "Distinct Host with more than 1 listing",
    "Distinct Host with more than 2 listing",
    "Distinct Host with more than 3 listing",
    "Number of Listing Neighbourhood when host has more than 1 listing",
]


def _labelled(values: list) -> Column:
    """An array of (condition, value) structs to be exploded into rows."""
    return F.array(
        *[
            F.struct(F.lit(label).alias("condition"), v.cast("bigint").alias("value"))
            for label, v in zip(PORTFOLIO_LABELS, values)
        ]
    )


def host_portfolio_summary(fact: DataFrame) -> DataFrame:
    """Five host counts where every fact row counts as a listing (months and copies included)."""
    w = copies(fact)
    pairs = fact.groupBy("host_id", "listing_neighbourhood").agg(
        F.coalesce(F.sum(F.when(F.col("listing_id").isNotNull(), w)), F.lit(0)).alias("n")
    )
    hosts = pairs.groupBy("host_id").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 1).alias("multi"))
    summary = hosts.agg(
        F.count("host_id").alias("all_hosts"),
        F.count_if(F.col("n") > 1).alias("gt1"),
        F.count_if(F.col("n") > 2).alias("gt2"),
        F.count_if(F.col("n") > 3).alias("gt3"),
        F.sum("multi").alias("pairs_gt1"),
    )
    return summary.select(
        F.inline(
            _labelled(
                [
                    F.col("all_hosts"),
                    F.col("gt1"),
                    F.col("gt2"),
                    F.col("gt3"),
                    F.coalesce(F.col("pairs_gt1"), F.lit(0)),
                ]
            )
        )
    )


def host_portfolio_summary_corrected(fact: DataFrame) -> DataFrame:
    """The same five host counts, counting distinct listings of hosts with a known id."""
    rows = fact.where(F.col("host_id").isNotNull())
    listings = rows.select("host_id", "listing_neighbourhood", "listing_id").distinct()
    per_host = listings.groupBy("host_id").agg(F.count_distinct("listing_id").alias("n"))
    per_pair = (
        listings.where(F.col("listing_neighbourhood").isNotNull())
        .groupBy("host_id", "listing_neighbourhood")
        .agg(F.count_distinct("listing_id").alias("n"))
        .groupBy("host_id")
        .agg(F.count_if(F.col("n") > 1).alias("multi"))
    )
    joined = per_host.join(per_pair, "host_id", "left")
    summary = joined.agg(
        F.count("host_id").alias("all_hosts"),
        F.count_if(F.col("n") > 1).alias("gt1"),
        F.count_if(F.col("n") > 2).alias("gt2"),
        F.count_if(F.col("n") > 3).alias("gt3"),
        F.sum("multi").alias("pairs_gt1"),
    )
    return summary.select(
        F.inline(
            _labelled(
                [
                    F.col("all_hosts"),
                    F.col("gt1"),
                    F.col("gt2"),
                    F.col("gt3"),
                    F.coalesce(F.col("pairs_gt1"), F.lit(0)),
                ]
            )
        )
    )


def single_listing_hosts(fact: DataFrame) -> DataFrame:
    """Hosts with exactly one fact row (the NULL host forms a group of its own)."""
    w = copies(fact)
    return (
        fact.groupBy("host_id")
        .agg(F.sum(F.when(F.col("listing_id").isNotNull(), w)).alias("n"))
        .where(F.col("n") == 1)
        .select("host_id")
    )


def single_listing_hosts_corrected(stage: DataFrame) -> DataFrame:
    """Hosts with exactly one distinct listing over all months, with that listing and its months."""
    return (
        stage.where(F.col("host_id").isNotNull() & F.col("listing_id").isNotNull())
        .groupBy("host_id")
        .agg(
            F.count_distinct("listing_id").alias("_listings"),
            F.min("listing_id").alias("listing_id"),
            F.count_distinct("month_year").alias("months"),
        )
        .where(F.col("_listings") == 1)
        .select("host_id", "listing_id", "months")
    )


def _single_row_hosts_by_district(fact: DataFrame, *measures: Column) -> DataFrame:
    """Measures per district of the known hosts with exactly one fact row.

    Rows are summed per host and district first, so a host with very many rows costs no
    more than one with few.
    """
    listed = F.sum(F.when(F.col("listing_id").isNotNull(), copies(fact)))
    per_district = (
        fact.where(F.col("host_id").isNotNull())
        .groupBy("host_id", "listing_neighbourhood")
        .agg(listed.alias("_listed"), *measures)
    )
    total = F.sum("_listed").over(Window.partitionBy("host_id"))
    return per_district.withColumn("_total", total).where(F.col("_total") == 1).drop("_listed", "_total")


def _census_code(code: Column) -> Column:
    return F.concat(F.lit("LGA"), code)


def single_listing_host_locations(
    fact: DataFrame, geo: DataFrame, medians_dim: DataFrame
) -> DataFrame:
    """District of each single-row host, repeated per suburb named like the district and per
    census row of that suburb's district."""
    counted = _single_row_hosts_by_district(fact, F.sum(copies(fact)).alias(COPIES))
    rows = expand_copies(counted).select("host_id", "listing_neighbourhood")
    suburbs = geo.where(F.col("suburb_name").isNotNull()).select(
        F.lower("suburb_name").alias("_suburb"), F.col("lga_code").alias("_code")
    )
    census = medians_dim.select(F.col("lga_code").alias("_census_code"))
    matched = rows.join(
        suburbs, F.lower(rows["listing_neighbourhood"]) == F.col("_suburb"), "left"
    )
    with_census = matched.join(
        census, _census_code(F.col("_code")) == F.col("_census_code"), "left"
    )
    return with_census.select("host_id", "listing_neighbourhood")


def mortgage_coverage(
    fact: DataFrame, geo: DataFrame, medians_dim: DataFrame, since=None
) -> DataFrame:
    """For single-row hosts: recent summed revenue against twelve months of median mortgage.

    ``since`` defaults to the latest month; rows on or after it count.
    """
    recent = fact.withColumn("_recent", F.col("month_year") >= _anchor(fact, since))
    revenue = (
        _single_row_hosts_by_district(
            recent,
            F.sum(F.when(F.col("_recent"), estimated_revenue() * copies(fact))).alias("revenue"),
            F.count_if("_recent").alias("_recent_rows"),
        )
        .where(F.col("_recent_rows") > 0)
        .drop("_recent_rows")
    )
    names = geo.where(F.col("lga_name").isNotNull()).select(
        F.lower("lga_name").alias("_name"), F.col("lga_code").alias("_code")
    )
    mortgage = medians_dim.select(
        F.col("lga_code").alias("_census_code"), "median_mortgage_repay_monthly"
    )
    matched = revenue.join(
        names, F.lower(revenue["listing_neighbourhood"]) == F.col("_name"), "left"
    ).join(mortgage, _census_code(F.col("_code")) == F.col("_census_code"), "left")
    per_group = matched.groupBy("host_id", "listing_neighbourhood", "revenue").agg(
        F.avg("median_mortgage_repay_monthly").alias("_mortgage"),
    )
    covered = F.coalesce(F.col("_mortgage") * 12 < F.col("revenue"), F.lit(False))
    return per_group.select(
        "host_id",
        "listing_neighbourhood",
        "revenue",
        covered.alias("revenue_greater_than_mortgage"),
    ).orderBy(F.asc_nulls_last("host_id"), F.asc_nulls_last("listing_neighbourhood"))


def mortgage_coverage_corrected(
    merged: DataFrame, stage: DataFrame, codes: DataFrame, medians_dim: DataFrame
) -> DataFrame:
    """For hosts with one distinct listing: trailing-year revenue against the annual mortgage.

    ``merged`` holds one current row per listing and month (late corrections
    applied); the district is looked up once in the code list.
    """
    hosts = single_listing_hosts_corrected(stage).select("host_id")
    revenue = (
        merged.where(trailing_year(merged))
        .groupBy("host_id", "listing_neighbourhood")
        .agg(F.sum(estimated_revenue()).alias("revenue"))
        .join(hosts, "host_id", "left_semi")
    )
    lookup = (
        codes.where(F.col("lga_name").isNotNull())
        .select(F.lower("lga_name").alias("_name"), F.col("lga_code").alias("_code"))
        .groupBy("_name")
        .agg(F.min("_code").alias("_code"))
    )
    mortgage = medians_dim.select(
        F.col("lga_code").alias("_census_code"), "median_mortgage_repay_monthly"
    )
    matched = revenue.join(
        lookup, F.lower(revenue["listing_neighbourhood"]) == F.col("_name"), "left"
    ).join(mortgage, _census_code(F.col("_code")) == F.col("_census_code"), "left")
    annual = (F.col("median_mortgage_repay_monthly") * 12).cast("bigint")
    return matched.select(
        "host_id",
        "listing_neighbourhood",
        "revenue",
        annual.alias("annual_mortgage"),
        (F.col("revenue") > annual).alias("revenue_greater_than_mortgage"),
    )


def census_profile(geo: DataFrame, population: DataFrame, suburbs: list | None = None) -> DataFrame:
    """Census person counts of the district around each suburb; ``suburbs`` names those wanted,
    in any case, and all are given without it. Suburbs whose district has no census row are left out."""
    named = geo.where(F.col("suburb_name").isNotNull())
    if suburbs is not None:
        named = named.where(F.lower("suburb_name").isin([s.lower() for s in suburbs]))
    districts = named.select("suburb_name", "lga_name", F.col("lga_code").alias("code"))
    return districts.join(population, "code").select("suburb_name", "lga_name", *population.columns)


def best_worst_age_profile(
    fact: DataFrame, codes: DataFrame, population: DataFrame, anchor=None
) -> DataFrame:
    """Persons per census age band in the best and worst revenue district, and their ratio."""
    ranking = neighbourhood_revenue_ranking(fact, anchor).where(
        F.col("estimated_revenue").isNotNull() & F.col("listing_neighbourhood").isNotNull()
    )
    best = ranking.orderBy(F.desc("estimated_revenue"), F.asc("listing_neighbourhood")).limit(1)
    worst = ranking.orderBy(F.asc("estimated_revenue"), F.asc("listing_neighbourhood")).limit(1)
    lookup = (
        codes.where(F.col("lga_name").isNotNull())
        .select(F.lower("lga_name").alias("_name"), F.col("lga_code").alias("_code"))
        .groupBy("_name")
        .agg(F.min("_code").alias("_code"))
    )
    bands = population.select(
        F.col("lga_code").alias("_census_code"), *[F.col(f"{b}_p") for b in AGE_BANDS]
    )

    def profile(side: DataFrame, label: str) -> DataFrame:
        matched = side.join(
            lookup, F.lower(side["listing_neighbourhood"]) == F.col("_name"), "left"
        ).join(bands, _census_code(F.col("_code")) == F.col("_census_code"), "left")
        stacked = F.array(
            *[F.struct(F.lit(b).alias("age_band"), F.col(f"{b}_p").alias("persons")) for b in AGE_BANDS]
        )
        return matched.select(
            F.col("listing_neighbourhood").alias(f"{label}_district"), F.inline(stacked)
        ).withColumnRenamed("persons", f"{label}_persons")

    joined = profile(best, "best").join(profile(worst, "worst"), "age_band", "full")
    order = F.array_position(F.array(*[F.lit(b) for b in AGE_BANDS]), F.col("age_band"))
    return joined.select(
        "age_band",
        "best_district",
        "worst_district",
        F.col("best_persons").cast("bigint").alias("best_persons"),
        F.col("worst_persons").cast("bigint").alias("worst_persons"),
        F.try_divide(F.col("best_persons").cast("double"), F.col("worst_persons")).alias("ratio"),
    ).orderBy(order)


def host_home_lga_share(stage: DataFrame, geo: DataFrame) -> DataFrame:
    """For hosts with several listings: share of (host, listing) pairs inside, outside or
    with unknown home district.

    Home districts are the districts of every suburb a host names as home;
    everything is joins and distinct projections, so no host's listings are
    ever gathered into one array.
    """
    # Months repeat the same places, so they are dropped before any join on the host, and the rest is stored.
    rows = (
        stage.where(F.col("host_id").isNotNull() & F.col("listing_id").isNotNull())
        .select("host_id", "listing_id", "host_neighbourhood", "listing_neighbourhood")
        .distinct()
        .checkpoint()
    )
    qualifying = (
        rows.groupBy("host_id")
        .agg(F.count_distinct("listing_id").alias("_n"))
        .where(F.col("_n") >= 2)
        .select("host_id")
    )
    rows = rows.join(qualifying, "host_id", "left_semi")
    suburbs = geo.where(F.col("suburb_name").isNotNull() & F.col("lga_name").isNotNull()).select(
        F.lower("suburb_name").alias("_suburb"), F.lower("lga_name").alias("_district")
    ).distinct()
    homes = (
        rows.where(F.col("host_neighbourhood").isNotNull())
        .select("host_id", F.lower("host_neighbourhood").alias("_suburb"))
        .distinct()
        .join(suburbs, "_suburb", "inner")
        .select("host_id", "_district")
        .distinct()
    )
    pairs = rows.select("host_id", "listing_id").distinct()
    inside = (
        rows.where(F.col("listing_neighbourhood").isNotNull())
        .select("host_id", "listing_id", F.lower("listing_neighbourhood").alias("_district"))
        .distinct()
        .join(homes, ["host_id", "_district"], "inner")
        .select("host_id", "listing_id")
        .distinct()
        .withColumn("_inside", F.lit(True))
    )
    has_home = homes.select("host_id").distinct().withColumn("_home", F.lit(True))
    classified = pairs.join(inside, ["host_id", "listing_id"], "left").join(has_home, "host_id", "left")
    home_class = (
        F.when(F.col("_home").isNull(), "unknown").when(F.col("_inside"), "inside").otherwise("outside")
    )
    per_class = classified.groupBy(home_class.alias("home_class")).agg(
        F.count_distinct("host_id").alias("hosts"), F.count(F.lit(1)).alias("pairs")
    )
    total = Window.partitionBy()
    return per_class.select(
        "home_class",
        "hosts",
        "pairs",
        (F.col("pairs") / F.sum("pairs").over(total)).alias("share"),
    )
