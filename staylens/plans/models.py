"""Predictive models learned from earlier months: nightly price and next-month inactivity.

The price model is a back-off table of median log prices per attribute
combination, built with aggregations only: it learns in one pass, scores by
joins against small per-level tables, and degrades gracefully to coarser
levels for rare combinations. The inactivity forecast is a logistic
regression from Spark ML over per-listing history features computed with
windows.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.sources.catalog import new_work_dir, store

# Attribute levels of the price model, finest first; the last level is the
# overall median.
PRICE_LEVELS = [
    ["_district", "property_type", "room_type", "accommodates"],
    ["_district", "room_type", "accommodates"],
    ["property_type", "room_type", "accommodates"],
    ["_district", "room_type"],
    ["room_type", "accommodates"],
    ["room_type"],
    [],
]


def _price_features(df: DataFrame) -> DataFrame:
    return df.withColumn("_district", F.lower("listing_neighbourhood"))


def price_model_by_attributes(merged: DataFrame, min_rows: int = 5, accuracy: int = 1000) -> DataFrame:
    """Predicted nightly price of each latest-month listing from earlier months.

    Training rows: months before the latest with price above 0; scored rows:
    the latest month with price above 0. For each scored row the prediction
    is exp(median log price) of the finest attribute level that has at least
    ``min_rows`` training rows.
    """
    latest = merged.agg(F.max("month_year")).scalar()
    train = _price_features(merged.where((F.col("month_year") < latest) & (F.col("price") > 0))).withColumn(
        "_log_price", F.log("price")
    )
    scored = _price_features(merged.where((F.col("month_year") == latest) & (F.col("price") > 0)))
    attributes = sorted({c for level in PRICE_LEVELS for c in level})
    out = scored.select("listing_id", *attributes)
    estimate = F.lit(None).cast("double")
    for i, level in enumerate(PRICE_LEVELS):
        table = train.groupBy(*level).agg(
            F.count(F.lit(1)).alias(f"_n{i}"),
            F.percentile_approx("_log_price", 0.5, accuracy).alias(f"_m{i}"),
        )
        if level:
            out = out.join(table, level, "left")
        else:
            out = out.withColumn(f"_m{i}", table.select(f"_m{i}").scalar()).withColumn(f"_n{i}", F.lit(min_rows))
        estimate = F.coalesce(estimate, F.when(F.col(f"_n{i}") >= min_rows, F.col(f"_m{i}")))
    return out.select("listing_id", F.exp(estimate).alias("predicted_price"))


HISTORY_FEATURES = [
    "availability_30",
    "price_log",
    "rating",
    "rated",
    "months_seen",
    "active_share",
    "price_change",
    "was_gap",
    "superhost",
]


def listing_month_features(merged: DataFrame) -> DataFrame:
    """Per listing and month: current attributes and history so far, plus the outcome in the
    next calendar month (``inactive_next``: absent or inactive), NULL for the latest month."""
    w = Window.partitionBy("listing_id").orderBy("month_year")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = merged.agg(F.max("month_year")).scalar()
    nxt_month = F.lead("month_year").over(w)
    nxt_active = F.lead("has_availability").over(w)
    next_is_following = nxt_month == F.add_months(F.col("month_year"), 1)
    outcome = F.when(
        F.col("month_year") < latest,
        ~F.coalesce(next_is_following & F.coalesce(nxt_active, F.lit(False)), F.lit(False)),
    )
    prev_price = F.lag("price").over(w)
    prev_month = F.lag("month_year").over(w)
    return merged.select(
        "listing_id",
        "month_year",
        "has_availability",
        F.coalesce(F.col("room_type"), F.lit("unknown")).alias("room_type"),
        F.coalesce(F.col("availability_30"), F.lit(30)).cast("double").alias("availability_30"),
        F.log1p(F.greatest(F.coalesce(F.col("price"), F.lit(0.0)), F.lit(0.0))).alias("price_log"),
        F.coalesce(F.col("review_scores_rating"), F.lit(0)).cast("double").alias("rating"),
        F.col("review_scores_rating").isNotNull().cast("double").alias("rated"),
        F.count(F.lit(1)).over(upto).cast("double").alias("months_seen"),
        (F.count_if(F.col("has_availability")).over(upto) / F.count(F.lit(1)).over(upto)).alias("active_share"),
        F.coalesce(F.log1p(F.col("price")) - F.log1p(prev_price), F.lit(0.0)).alias("price_change"),
        F.coalesce(prev_month < F.add_months(F.col("month_year"), -1), F.lit(False)).cast("double").alias("was_gap"),
        F.coalesce(F.col("host_is_superhost"), F.lit(False)).cast("double").alias("superhost"),
        outcome.cast("double").alias("inactive_next"),
    )


def _classifier() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="room_type", outputCol="_room_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_room_idx"], outputCols=["_room_vec"]),
            VectorAssembler(inputCols=HISTORY_FEATURES + ["_room_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="inactive_next", maxIter=50, regParam=0.01),
        ]
    )


def inactivity_forecast(merged: DataFrame, train_until=None) -> DataFrame:
    """Probability that each active listing of the scoring month is inactive or gone next month.

    Trains on active listing-months whose next month is known and earlier
    than ``train_until`` (default: the latest month, which is scored). Returns
    listing_id, month_year, probability and the predicted flag: probability
    at least the training share of listings that went inactive, so the flag
    marks listings at above-usual risk.
    """
    # Learning reads the features several times, so they are stored once.
    path = os.path.join(new_work_dir(merged.sparkSession, "forecast"), "listing_month_features")
    feats = store(listing_month_features(merged).where(F.col("has_availability")), path)
    latest = merged.agg(F.max("month_year")).first()[0]
    score_month = latest if train_until is None else train_until
    train = feats.where((F.col("month_year") < score_month) & F.col("inactive_next").isNotNull())
    if train_until is not None:
        train = train.where(F.add_months(F.col("month_year"), 1) < F.lit(score_month))
    model = _classifier().fit(train)
    scored = model.transform(feats.where(F.col("month_year") == F.lit(score_month)))
    probability = vector_to_array(F.col("probability"))[1]
    base_rate = train.agg(F.avg("inactive_next")).scalar()
    return scored.select(
        "listing_id",
        "month_year",
        probability.alias("probability"),
        (probability >= base_rate).alias("predicted_inactive"),
    )
