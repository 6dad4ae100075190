"""Catalog helpers: layer namespaces, table replacement and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("staging", "warehouse", "datamart")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    never a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"staylens-{purpose}-{uuid.uuid4().hex[:12]}")


def layer_namespaces(spark: SparkSession, root: str, prefix: str = "") -> dict:
    """Creates the staging, warehouse and mart namespaces under ``root`` if missing.

    Returns ``{layer: database name}``.
    """
    names = {}
    for layer in LAYERS:
        db = f"{prefix}{layer}"
        location = os.path.join(root, layer)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
        names[layer] = db
    return names


def store(df: DataFrame, path: str, partition_by: list | None = None) -> DataFrame:
    """Writes ``df`` as Parquet to ``path``, replacing what is there, and returns the stored rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end; Spark marks it when the last file is in place."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def replace_table(df: DataFrame, name: str, partition_by: list | None = None) -> None:
    """Stores ``df`` as table ``name`` (database.table), replacing earlier contents.

    The files lie in the database's folder under the table's name, so a later session finds and
    replaces them there even if its catalog has started empty.
    """
    database, table = name.replace("`", "").split(".")
    folder = df.sparkSession.catalog.getDatabase(database).locationUri
    writer = df.write.mode("overwrite").format("parquet").option("path", f"{folder}/{table}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
