"""Patterns in the listings: unbeaten kinds of property, districts held together and lasting shifts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import estimated_revenue, stays
from staylens.operators.skyline import unbeaten

KIND = ["listing_neighbourhood", "property_type", "room_type", "accommodates"]


def unbeaten_listing_types(merged: DataFrame) -> DataFrame:
    """The kinds of property in each district that no other beats in both stays and revenue per guest."""
    known = F.col("availability_30").isNotNull() & F.col("price").isNotNull() & (F.col("accommodates") > 0)
    kinds = (
        merged.where(F.col("has_availability") & known)
        .groupBy(*KIND)
        .agg(F.sum(stays()).alias("total_stays"), F.avg(estimated_revenue()).alias("_revenue"))
        .select(*KIND, "total_stays", (F.col("_revenue") / F.col("accommodates")).alias("revenue_per_guest"))
    )
    return unbeaten(kinds, "listing_neighbourhood", "total_stays", "revenue_per_guest")


def districts_held_together(staged: DataFrame, least_hosts: int = 3, least_share: float = 0.005) -> DataFrame:
    """Sets of districts that enough hosts hold listings in together, among hosts with two districts or more."""
    held = (
        staged.where(F.col("host_id").isNotNull() & F.col("listing_neighbourhood").isNotNull())
        .groupBy("host_id")
        .agg(F.collect_set(F.lower("listing_neighbourhood")).alias("items"))
        .where(F.size("items") > 1)
        .select("items")
        .checkpoint()
    )
    hosts = held.count()
    least = max(least_hosts, math.ceil(least_share * hosts - 1e-9))
    if hosts < least:
        return staged.sparkSession.createDataFrame([], "districts array<string>, hosts bigint, share double")
    sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / hosts).fit(held).freqItemsets
    return sets.where(F.size("items") > 1).select(
        F.array_sort("items").alias("districts"), F.col("freq").alias("hosts"), (F.col("freq") / F.lit(hosts)).alias("share")
    )


def cheapest_runs(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """The first positions of the runs into which a series is divided best.

    A division costs the squared distances from the mean of each run, and ``penalty`` times the series' own
    noise for every run. Of equally cheap divisions the one with the fewest runs holds, then the one
    with the earliest starts.
    """
    n, tie = len(values), 1e-9
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))

    def spread(low: int, high: int) -> float:
        return max(0.0, squares[high] - squares[low] - (sums[high] - sums[low]) ** 2 / (high - low))

    # cost[k][i]: the least spread of the values from i on in k + 1 runs.
    cost = [[spread(i, n) if n - i >= least else math.inf for i in range(n)]]
    while len(cost) < n // least:
        before = cost[-1]
        cost.append([min((spread(i, j) + before[j] for j in range(i + least, n)), default=math.inf) for i in range(n)])
    totals = [row[0] + penalty * noise * (k + 1) for k, row in enumerate(cost)]
    runs = next((k for k, total in enumerate(totals) if total < min(totals) + tie), 0)
    starts = [0]
    for left in range(runs, 0, -1):
        i = starts[-1]
        starts.append(next(j for j in range(i + least, n) if spread(i, j) + cost[left - 1][j] < cost[left][i] + tie))
    return starts


def lasting_level_shifts(merged: DataFrame, least_months: int = 3, penalty: float = 6.0) -> DataFrame:
    """Months in which a district's number of active listings moved to a new level that lasted.

    The series of every district runs over all months of the table, with 0 where it has no active row.
    Levels are compared as logarithms, so large and small districts are judged alike.
    """
    span = merged.agg(F.min("month_year"), F.max("month_year")).first()
    active = (
        merged.where(F.col("listing_neighbourhood").isNotNull())
        .groupBy("listing_neighbourhood", "month_year")
        .agg(F.count_if("has_availability").alias("n"))
    )

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        months = pd.date_range(span[0], span[1], freq="MS")
        n = series.set_index(pd.to_datetime(series["month_year"]))["n"].reindex(months, fill_value=0).to_numpy(float)
        starts = cheapest_runs(np.log1p(n), least_months, penalty)
        levels = [part.mean() for part in np.split(n, starts[1:])]
        return pd.DataFrame(
            {
                "listing_neighbourhood": series["listing_neighbourhood"].iloc[0],
                "shift_month": pd.Series([months[i].date() for i in starts[1:]], dtype=object),
                "level_before": levels[:-1],
                "level_after": levels[1:],
            }
        )

    kind = "listing_neighbourhood string, shift_month date, level_before double, level_after double"
    return active.groupBy("listing_neighbourhood").applyInPandas(shifts, kind)
