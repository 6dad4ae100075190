"""Booked stays: terms at the time of booking, nights sold twice, the monthly district mart and misspelt suburbs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import estimated_revenue, null_token, stays
from staylens.operators.periods import join_period, open_periods
from staylens.operators.similar_names import closest_names

LONGEST_STAY = 365
BOOKINGS_PER_PARTITION = 250_000


def _usable() -> F.Column:
    return F.col("nights").between(1, LONGEST_STAY)


def booked_stays(bookings: DataFrame) -> DataFrame:
    """Bookings that weren't called off, exact repeats once, with a possible number of nights.

    A listing's stays lie in one partition, so steps by listing need no further shuffle. The number of
    partitions grows with the bookings, so a task's memory doesn't.
    """
    partitions = 1 + bookings.count() // BOOKINGS_PER_PARTITION
    return bookings.where(F.col("cancelled_on").isNull() & _usable()).repartition(partitions, "listing_id").distinct()


def unusable_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings as delivered whose number of nights can't be right."""
    return bookings.where(~F.coalesce(_usable(), F.lit(False)))


def _end() -> F.Column:
    """The day after a stay's last night."""
    return F.date_add("first_night", F.col("nights").cast("int"))


def booking_terms(bookings: DataFrame, merged: DataFrame, hosts: DataFrame) -> DataFrame:
    """Every booking with the listing's host and price, and the host's name and status, when it was made.

    ``merged`` are the current listing-months, ``hosts`` the periods of ``history.host_history``. A
    listing's row holds from its month until that of the next one.
    """
    listings = merged.select("listing_id", "month_year", "host_id", F.col("price").alias("listed_price"))
    terms = join_period(bookings.distinct(), open_periods(listings, "listing_id", "month_year"), "listing_id", "booked_on")
    terms = join_period(terms, hosts.drop("host_neighbourhood"), "host_id", "booked_on")
    listed = F.nullif(F.col("nights") * F.col("listed_price"), F.lit(0.0))
    return terms.select(
        "listing_id", "booked_on", "first_night", "nights", "amount", "host_id", "host_name", "host_is_superhost",
        "listed_price", (F.col("amount") / listed).alias("price_ratio"),
    )


def double_bookings(bookings: DataFrame) -> DataFrame:
    """Unbroken runs of nights of a listing that two stays or more cover.

    The number of stays at once only changes on days when one starts or ends, so nights aren't listed singly.
    """
    starts, ends = (F.struct(day.alias("day"), F.lit(n).alias("change")) for day, n in ((F.col("first_night"), 1), (_end(), -1)))
    by_day = Window.partitionBy("listing_id").orderBy("day")
    days = (
        booked_stays(bookings)
        .select("listing_id", F.inline(F.array(starts, ends)))
        .groupBy("listing_id", "day")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("arrivals"))
        .select("listing_id", "day", "arrivals", F.sum("change").over(by_day).alias("stays"), F.lead("day").over(by_day).alias("until"))
    )
    begins = (F.col("stays") > 1) & (F.lag("stays", 1, 0).over(by_day) < 2)
    runs = days.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(by_day))
    # A stay in a run covers its first night or arrives later.
    staying = F.min_by(F.col("stays") - F.col("arrivals"), "day")
    return runs.where("stays > 1").groupBy("listing_id", "_run").agg(
        F.min("day").alias("first_night"),
        F.date_sub(F.max("until"), 1).alias("last_night"),
        (staying + F.sum("arrivals")).alias("stays"),
        F.max("stays").alias("most_at_once"),
    ).drop("_run")


def _booked_months(stays_: DataFrame) -> DataFrame:
    """Per listing and month: nights that a stay covers, each once, and the amounts that fall on them."""
    before = Window.partitionBy("listing_id").orderBy("first_night").rowsBetween(Window.unboundedPreceding, -1)
    months = F.sequence(F.trunc("first_night", "month"), F.date_sub("end", 1), F.expr("INTERVAL 1 MONTH"))
    pieces = (
        stays_.withColumn("end", _end())
        .withColumn("new_from", F.greatest("first_night", F.max("end").over(before)))
        .withColumn("month_year", F.explode(months))
    )

    def nights_from(day: str) -> F.Column:
        low, high = F.greatest(day, "month_year"), F.least("end", F.add_months("month_year", 1))
        return F.greatest(F.date_diff(high, low), F.lit(0))

    return pieces.groupBy("listing_id", "month_year").agg(
        F.sum(nights_from("new_from")).alias("booked_nights"),
        F.sum(F.col("amount") / F.col("nights") * nights_from("first_night")).alias("booked_revenue"),
    )


def dm_booked_stays(bookings: DataFrame, merged: DataFrame) -> DataFrame:
    """Booked nights and revenue per district and month, beside the estimate from 30-day availability.

    A stay's amount is spread evenly over its nights. A listing counts for the district of its latest
    listing-month so far, or for none.
    """
    districts = open_periods(merged.select("listing_id", "month_year", "listing_neighbourhood"), "listing_id", "month_year")
    booked = join_period(_booked_months(booked_stays(bookings)), districts, "listing_id", "month_year").drop("listing_id")
    estimated = merged.where("has_availability").select(
        "listing_neighbourhood", "month_year", stays().alias("estimated_nights"), estimated_revenue().alias("estimated_revenue")
    )
    measures = {"booked_nights": "bigint", "booked_revenue": "double", "estimated_nights": "bigint", "estimated_revenue": "double"}
    return (
        booked.unionByName(estimated, allowMissingColumns=True)
        .groupBy("listing_neighbourhood", "month_year")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in measures.items()])
    )


def suburb_name_suggestions(bookings: DataFrame, rows: DataFrame, suburbs: DataFrame, most_edits: int = 2) -> DataFrame:
    """Places in bookings and listings that no suburb is named, with the suburbs they most likely mean.

    Names are compared in lower case without spaces around them. A place that is like no suburb has one
    row without a suggestion.
    """

    def cleaned(column: str) -> F.Column:
        return F.nullif(F.trim(F.lower(column)), F.lit(""))

    def counted(table: DataFrame, column: str, count: str) -> DataFrame:
        return table.groupBy(null_token(column).alias("_text")).agg(F.count("*").alias(count)).select(cleaned("_text").alias("name"), count)

    listed = suburbs.select(cleaned("suburb_name").alias("name")).dropna().distinct()
    places = (
        counted(bookings, "guest_suburb", "bookings")
        .unionByName(counted(rows, "host_neighbourhood", "listing_rows"), allowMissingColumns=True)
        .dropna(subset=["name"])
        .groupBy("name")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bookings", "listing_rows")])
        .join(listed, "name", "left_anti")
    )
    found = closest_names(places.select("name"), listed, most_edits)
    return places.join(found, "name", "left").select(
        F.col("name").alias("place"), F.col("suggestion").alias("suggested_suburb"), "edits", "bookings", "listing_rows"
    )
