"""Warns when a region's monthly listing file is overdue, from the stream of landed files.

Each micro-batch adds the months that landed to a small table, in folders of its own, and then stores the
notices that are new: a warning once the due time has passed, and its withdrawal once the file has landed.
Both follow from what has landed up to the batch, so a batch that is stopped and replayed stores the same again.
Time passes with the files: the clock is the newest modification time so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.latest import LOAD, store_changes, stored_changes

MONTHLY_FILE = r"^listings/([^/]+)/(0[1-9]|1[0-2])_([0-9]{4})[.]csv\z"
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("month_year", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("newest", T.TimestampType()),
    ]
)
NOTICE_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("month_year", T.DateType()),
        T.StructField("notice", T.StringType()),
        T.StructField("since", T.TimestampType()),
    ]
)


def landed_months(files: DataFrame) -> DataFrame:
    """Regions and months whose monthly file landed; all other files share one row that only moves the clock."""
    year, month = (F.regexp_extract("path", MONTHLY_FILE, part).try_cast("int") for part in (3, 2))
    region = F.when(F.col("path").rlike(MONTHLY_FILE), F.regexp_extract("path", MONTHLY_FILE, 1))
    return files.groupBy(region.alias("region"), F.make_date(year, month, F.lit(1)).alias("month_year")).agg(
        F.min("modified_at").alias("landed_at"), F.max("modified_at").alias("newest")
    )


def file_deadlines(landed: DataFrame, due_day: int = 6) -> DataFrame:
    """Every region's months that were due before the clock, from its first month on, and whether their file landed.

    A file is due when ``due_day`` of its month ends (UTC). ``status`` is on_time, open (overdue) or
    withdrawn (landed after it was overdue).
    """
    clock = landed.agg(F.max("newest")).scalar()
    today = F.date_from_unix_date(F.floor(F.unix_seconds(clock) / 86400).cast("int"))
    months = landed.where(F.col("region").isNotNull()).groupBy("region", "month_year").agg(F.min("landed_at").alias("landed_at"))
    first = months.groupBy("region").agg(F.min("month_year").alias("first"))
    expected = first.where(F.col("first") <= today).select(
        "region", F.explode(F.sequence("first", F.greatest("first", today), F.expr("INTERVAL 1 MONTH"))).alias("month_year")
    )
    due = F.timestamp_seconds(F.unix_date(F.date_add("month_year", due_day)).cast("bigint") * 86400)
    status = F.when(F.col("landed_at").isNull(), "open").when(F.col("landed_at") <= F.col("due_at"), "on_time").otherwise("withdrawn")
    return (
        expected.withColumn("due_at", due)
        .where(F.col("due_at") < clock)
        .join(months, ["region", "month_year"], "left")
        .select("region", "month_year", "due_at", "landed_at", status.alias("status"))
    )


def _notices(deadlines: DataFrame) -> DataFrame:
    raised = deadlines.where("status != 'on_time'").select("region", "month_year", F.lit("raised").alias("notice"), F.col("due_at").alias("since"))
    withdrawn = deadlines.where("status = 'withdrawn'").select("region", "month_year", F.lit("withdrawn"), "landed_at")
    return raised.union(withdrawn)


def apply_landed_files(spark: SparkSession, files: DataFrame, batch_id: int, state: str, notices: str, due_day: int) -> None:
    """Adds one batch of landed files to ``state`` and the notices that follow from it to ``notices``."""
    store_changes(landed_months(files), state, "month_year", batch_id)
    seen = stored_changes(spark, state, LANDED_SCHEMA)
    now, before = (_notices(file_deadlines(seen.where(F.col(LOAD) <= load), due_day)) for load in (batch_id, batch_id - 1))
    store_changes(now.join(before, ["region", "month_year", "notice"], "left_anti"), notices, "month_year", batch_id)


def watch_landed_files(
    spark: SparkSession, manifest: str, schema: T.StructType, state: str, notices: str, checkpoint: str, due_day: int = 6
) -> None:
    """Brings the notices up to date with the manifest files (path, modified_at) that are new under ``manifest``."""
    query = (
        spark.readStream.schema(schema).parquet(manifest)
        .writeStream.foreachBatch(lambda files, batch_id: apply_landed_files(spark, files, batch_id, state, notices, due_day))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def overdue_files(spark: SparkSession, state: str, due_day: int = 6) -> DataFrame:
    """The deadlines as they stand after the last batch."""
    return file_deadlines(stored_changes(spark, state, LANDED_SCHEMA), due_day)
