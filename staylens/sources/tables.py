"""Input tables of one data folder.

A data folder holds one Parquet dataset per input: ``listing_rows`` (listing
rows as delivered, with their source file and landing time), ``lga_codes``,
``lga_suburbs``, ``census_population``, ``census_medians``,
``landed_files`` and ``bookings``. Reads are lazy, so Spark prunes columns and pushes filters
into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "listing_rows",
    "lga_codes",
    "lga_suburbs",
    "census_population",
    "census_medians",
    "landed_files",
    "bookings",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Inputs:
    """Lazy access to the input tables of one folder: ``Inputs(spark, root).listing_rows``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
