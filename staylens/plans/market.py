"""Market analyses over the corrected listing-month table: occupancy, room mix, price
quartiles, review trends, revenue against census figures, revenue shares and top hosts,
plus approximate forms of three measures that stay cheap at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import estimated_revenue, stays
from staylens.plans.analyses import trailing_year

DISTRICT_MONTH = ["listing_neighbourhood", "month_year"]


def occupancy_by_district_month(merged: DataFrame) -> DataFrame:
    """Booked share of the next-30-day nights of active listings per district and month."""
    rows = merged.where(F.col("has_availability") & F.col("availability_30").isNotNull())
    g = rows.groupBy(*DISTRICT_MONTH).agg(
        F.count(F.lit(1)).alias("listings"), F.sum(stays()).cast("bigint").alias("booked_nights")
    )
    return g.select(
        *DISTRICT_MONTH,
        "listings",
        "booked_nights",
        (F.col("listings") * 30).cast("bigint").alias("offered_nights"),
        (F.col("booked_nights") / (F.col("listings") * 30)).alias("occupancy"),
    )


def room_type_mix(merged: DataFrame) -> DataFrame:
    """Listings per district, month and room type, with each type's share of the district-month."""
    g = merged.groupBy(*DISTRICT_MONTH, "room_type").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy(*DISTRICT_MONTH))
    return g.select(*DISTRICT_MONTH, "room_type", "listings", (F.col("listings") / total).alias("share"))


def price_quartiles_by_room_type(merged: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation) of active prices per room type and month."""
    rows = merged.where(F.col("has_availability") & F.col("price").isNotNull())
    g = rows.groupBy("room_type", "month_year").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    )
    return g.select(
        "room_type",
        "month_year",
        "listings",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def review_score_trends(merged: DataFrame) -> DataFrame:
    """Per district and month: reviewed listings and the mean overall rating and sub-scores.

    The sub-scores are not carried by the merged table, so ``merged`` must
    include them (see ``merge_listing_corrections(extra=...)``).
    """
    return merged.groupBy(*DISTRICT_MONTH).agg(
        F.count("review_scores_rating").alias("reviewed_listings"),
        F.avg("review_scores_rating").alias("mean_rating"),
        F.avg("review_scores_accuracy").alias("mean_accuracy"),
        F.avg("review_scores_cleanliness").alias("mean_cleanliness"),
        F.avg("review_scores_checkin").alias("mean_checkin"),
        F.avg("review_scores_communication").alias("mean_communication"),
        F.avg("review_scores_value").alias("mean_value"),
    )


def _district_codes(codes: DataFrame) -> DataFrame:
    return (
        codes.where(F.col("lga_name").isNotNull())
        .select("lga_code", "lga_name")
        .distinct()
        .select("lga_code", "lga_name", F.lower("lga_name").alias("_name"))
    )


def _matched_trailing_year(merged: DataFrame, codes: DataFrame, active_only: bool) -> DataFrame:
    rows = merged.where(trailing_year(merged))
    if active_only:
        rows = rows.where(F.col("has_availability"))
    return rows.join(
        _district_codes(codes),
        F.lower(rows["listing_neighbourhood"]) == F.col("_name"),
        "inner",
    )


def revenue_per_capita_by_district(
    merged: DataFrame, codes: DataFrame, population: DataFrame
) -> DataFrame:
    """Trailing-year estimated revenue per resident of each coded district."""
    rows = _matched_trailing_year(merged, codes, active_only=False)
    g = rows.groupBy("lga_code", "lga_name").agg(F.sum(estimated_revenue()).alias("revenue"))
    persons = population.select(F.col("lga_code").alias("_census_code"), F.col("tot_p_p").alias("persons"))
    joined = g.join(
        persons, F.concat(F.lit("LGA"), F.col("lga_code")) == F.col("_census_code"), "left"
    )
    return joined.select(
        "lga_code",
        "lga_name",
        "revenue",
        F.col("persons").cast("bigint").alias("persons"),
        F.try_divide(F.col("revenue"), F.col("persons")).alias("revenue_per_person"),
    )


def revenue_vs_rent_by_district(merged: DataFrame, codes: DataFrame, medians: DataFrame) -> DataFrame:
    """Mean monthly revenue of an active listing against the district's median monthly rent."""
    rows = _matched_trailing_year(merged, codes, active_only=True)
    g = rows.groupBy("lga_code", "lga_name").agg(
        F.count(F.lit(1)).alias("active_rows"), F.avg(estimated_revenue()).alias("mean_monthly_revenue")
    )
    rent = medians.select(
        F.col("lga_code").alias("_census_code"),
        (F.col("median_rent_weekly") * 52 / 12).alias("monthly_rent"),
    )
    joined = g.join(
        rent, F.concat(F.lit("LGA"), F.col("lga_code")) == F.col("_census_code"), "left"
    )
    return joined.select(
        "lga_code",
        "lga_name",
        "active_rows",
        "mean_monthly_revenue",
        "monthly_rent",
        F.try_divide(F.col("mean_monthly_revenue"), F.col("monthly_rent")).alias("revenue_to_rent"),
    )


def district_revenue_share(merged: DataFrame) -> DataFrame:
    """Each district's share of the month's estimated revenue and its rank in that month."""
    g = merged.groupBy(*DISTRICT_MONTH).agg(
        F.coalesce(F.sum(estimated_revenue()), F.lit(0.0)).alias("revenue")
    )
    month = Window.partitionBy("month_year")
    ranked = Window.partitionBy("month_year").orderBy(F.desc("revenue"))
    return g.select(
        *DISTRICT_MONTH,
        "revenue",
        F.try_divide(F.col("revenue"), F.sum("revenue").over(month)).alias("share"),
        F.rank().over(ranked).cast("bigint").alias("rank"),
    )


def top_hosts_by_revenue(merged: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts with the highest trailing-year estimated revenue in each district.

    The rank filter lets Spark keep only the k best rows per district in each
    task before the window shuffle.
    """
    rows = merged.where(
        F.col("host_id").isNotNull() & F.col("listing_neighbourhood").isNotNull() & trailing_year(merged)
    )
    g = (
        rows.groupBy("listing_neighbourhood", "host_id")
        .agg(
            F.sum(estimated_revenue()).alias("revenue"),
            F.count_distinct("listing_id").alias("listings"),
        )
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("listing_neighbourhood").orderBy(F.desc("revenue"), F.asc("host_id"))
    return (
        g.withColumn("position", F.row_number().over(w).cast("bigint"))
        .where(F.col("position") <= k)
        .select("listing_neighbourhood", "host_id", "revenue", "listings", "position")
    )


def commercial_host_share(merged: DataFrame) -> DataFrame:
    """Per district and month, the share of active listings held by hosts with two or more
    active listings that month."""
    # merged has one row per listing and month, so counting rows counts listings.
    held = (
        merged.where(F.col("has_availability"))
        .groupBy("host_id", *DISTRICT_MONTH)
        .agg(F.count(F.lit(1)).alias("_rows"), F.count("listing_id").alias("_listings"))
    )
    in_month = F.sum("_listings").over(Window.partitionBy("host_id", "month_year"))
    multi = F.col("host_id").isNotNull() & (F.col("_in_month") >= 2)
    g = held.withColumn("_in_month", in_month).groupBy(*DISTRICT_MONTH).agg(
        F.sum("_rows").alias("active_listings"),
        F.sum(F.when(multi, F.col("_rows")).otherwise(0)).alias("multi_host_listings"),
    )
    return g.select(
        *DISTRICT_MONTH,
        "active_listings",
        "multi_host_listings",
        (F.col("multi_host_listings") / F.col("active_listings")).alias("multi_host_share"),
    )


def census_revenue_correlations(revenue: DataFrame, population: DataFrame, medians: DataFrame) -> DataFrame:
    """How census measures go with the mean monthly revenue of districts: one row per measure.

    ``revenue`` has lga_code and mean_monthly_revenue. Person counts are taken as shares of all
    persons, but for the total itself; medians and averages are taken as they are.
    """
    known = revenue.select(F.concat(F.lit("LGA"), "lga_code").alias("lga_code"), F.col("mean_monthly_revenue").alias("_revenue"))
    # A row without values keeps every measure in the result, whatever districts there are.
    nothing = known.sparkSession.range(1).selectExpr("CAST(NULL AS string) AS lga_code", "CAST(NULL AS double) AS _revenue")
    districts = known.unionByName(nothing).join(population, "lga_code", "left").join(medians, "lga_code", "left")
    measures = {c: f"try_divide(CAST({c} AS double), tot_p_p)" for c in population.columns if c.endswith("_p")}
    measures |= {c: f"CAST({c} AS double)" for c in ["tot_p_p", *medians.columns] if c != "lga_code"}
    cells = ", ".join(f"'{name}', {value}" for name, value in measures.items())
    figures = districts.selectExpr("_revenue", f"stack({len(measures)}, {cells}) AS (measure, _value)")
    both = F.col("_value").isNotNull() & F.col("_revenue").isNotNull()
    value, income = F.when(both, F.col("_value")), F.when(both, F.col("_revenue"))
    varied = (F.min(value) < F.max(value)) & (F.min(income) < F.max(income))
    correlation = F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(value, income))))
    return figures.groupBy("measure").agg(
        F.count_if(both).alias("districts"), correlation.alias("correlation")
    )


def matched_price_index(merged: DataFrame) -> DataFrame:
    """Price index per district from listings that were also offered in the month before, starting at 100."""
    offered = merged.where(F.col("has_availability") & (F.col("price") > 0))
    by_month = Window.partitionBy("listing_id").orderBy("month_year")
    matched = F.lag("month_year").over(by_month) == F.add_months("month_year", -1)
    change = F.when(matched, F.log("price") - F.log(F.lag("price").over(by_month)))
    months = offered.select(*DISTRICT_MONTH, change.alias("_change")).groupBy(*DISTRICT_MONTH).agg(
        F.count("_change").alias("matched_listings"), F.avg("_change").alias("_change")
    )
    so_far = Window.partitionBy("listing_neighbourhood").orderBy("month_year")
    return months.select(
        *DISTRICT_MONTH,
        "matched_listings",
        F.exp("_change").alias("price_change"),
        (F.exp(F.coalesce(F.sum("_change").over(so_far), F.lit(0.0))) * 100).alias("price_index"),
    )


def listing_price_position(merged: DataFrame) -> DataFrame:
    """Each active listing's latest price against listings of the same district, room type and size.

    Listings are counted per price first, so a large group is ranked by its distinct prices.
    """
    group = ["listing_neighbourhood", "room_type", "accommodates"]
    latest = merged.agg(F.max("month_year")).scalar()
    rows = merged.where((F.col("month_year") == latest) & F.col("has_availability") & F.col("price").isNotNull())
    rows = rows.select("listing_id", "host_id", "price", *group)
    everyone = Window.partitionBy(*group)
    cheaper = everyone.orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    prices = rows.groupBy(*group, "price").agg(F.count("*").alias("_n")).select(
        *[F.col(c).alias(f"_{c}") for c in [*group, "price"]],
        (F.sum("_n").over(everyone) - 1).alias("similar_listings"),
        F.percentile("price", F.lit(0.5), F.col("_n")).over(everyone).alias("median_price"),
        F.coalesce(F.sum("_n").over(cheaper), F.lit(0)).alias("_cheaper"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, "price"]]
    return rows.join(prices, same).select(
        "listing_id",
        "host_id",
        "price",
        "similar_listings",
        "median_price",
        F.try_divide("price", "median_price").alias("price_to_median"),
        F.try_divide(F.col("_cheaper").cast("double"), "similar_listings").alias("share_cheaper"),
    )


# Approximate measures -------------------------------------------------------


def approx_median_price_by_district(merged: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median active price per district and month.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error about n / accuracy) and returns one of the group's values, so it
    merges map-side and never holds a group's prices.
    """
    rows = merged.where(F.col("has_availability") & F.col("price").isNotNull())
    return rows.groupBy(*DISTRICT_MONTH).agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("price", 0.5, accuracy).alias("approx_median_price"),
    )


def approx_distinct_hosts_by_district(staged: DataFrame, lg_nominal_entries: int = 12) -> DataFrame:
    """Approximate distinct hosts per district and month with a theta sketch.

    The sketch is exact while a group has fewer than 2^lg_nominal_entries
    distinct hosts and has a relative standard error of about
    1/sqrt(2^lg_nominal_entries) beyond.
    """
    return staged.groupBy(*DISTRICT_MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg("host_id", lg_nominal_entries)))
        .cast("bigint")
        .alias("approx_hosts"),
    )


def approx_heavy_hosts(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Hosts holding at least ``share`` of all delivered rows, with their row counts.

    Counts per host combine map-side, so the shuffle carries one partial count
    per host and task; the total is a scalar subquery. The counts are exact,
    which is within any approximation bound.
    """
    total = rows.agg(F.count(F.lit(1))).scalar()
    per_host = rows.where(F.col("host_id").isNotNull()).groupBy("host_id").agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    return per_host.where(F.col("approx_rows") >= total * F.lit(share))
