"""Landed files: routing by folder and name pattern, positional CSV scans, and CSV exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.columns import file_month, null_token
from staylens.schemas import CENSUS_MEDIAN_COLUMNS, CENSUS_POPULATION_COLUMNS, LISTING_SOURCE_COLUMNS

# Input name, folder prefix and whole-path pattern of each landed input.
INPUT_PATTERNS = [
    ("listings", "listings/", r".*[.]csv"),
    ("lga_codes", "NSW_LGA/", r".*CODE[.]csv"),
    ("lga_suburbs", "NSW_LGA/", r".*SUBURB[.]csv"),
    ("census_population", "Census_LGA/", r".*G01.*.[.]csv"),
    ("census_medians", "Census_LGA/", r".*G02.*.[.]csv"),
]

# Folder, file name pattern and columns by position of the geography and census inputs.
REFERENCE_FILES = {
    "lga_codes": ("NSW_LGA", "*CODE.csv", ["lga_code", "lga_name"]),
    "lga_suburbs": ("NSW_LGA", "*SUBURB.csv", ["lga_name", "suburb_name"]),
    "census_population": ("Census_LGA", "*G01*?.csv", CENSUS_POPULATION_COLUMNS),
    "census_medians": ("Census_LGA", "*G02*?.csv", CENSUS_MEDIAN_COLUMNS),
}


def route_landed_files(files: DataFrame) -> DataFrame:
    """Assigns each landed file (path, bytes, modified_at) to the input it feeds, or NULL.

    Patterns match the whole path, case-sensitively; a listing file also gets
    the month named by its MM_YYYY file name.
    """
    path = F.col("path")
    routed = F.lit(None).cast("string")
    for name, prefix, pattern in reversed(INPUT_PATTERNS):
        hit = path.startswith(prefix) & path.rlike(f"^(?:{pattern})$")
        routed = F.when(hit, F.lit(name)).otherwise(routed)
    stem = F.substring_index(F.substring_index(path, "/", -1), ".", 1)
    month = F.when(
        (routed == "listings") & stem.rlike(r"^[0-9]{2}_[0-9]{4}$"), file_month(path)
    )
    return files.select("path", routed.alias("input"), month.alias("month_year"), "bytes", "modified_at")


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its size and modification time, without reading contents.

    ``root`` is an absolute path or URI; paths are relative to it. The file system is asked directly, as
    Spark's readers pass over names that start with ``_`` or ``.``.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    top = system.makeQualified(folder).toUri().getPath().rstrip("/")
    found, rows = system.listFiles(folder, True), []
    while found.hasNext():
        status = found.next()
        rows.append((status.getPath().toUri().getPath()[len(top) + 1 :], status.getLen(), status.getModificationTime()))
    listed = spark.createDataFrame(rows, "path string, bytes bigint, modified bigint")
    return listed.select("path", "bytes", F.timestamp_millis("modified").alias("modified_at"))


def csv_scan(spark: SparkSession, root: str, folder: str, pattern: str, columns: list, multiline: bool = True) -> DataFrame:
    """Reads every CSV file under ``root/folder`` whose name matches ``pattern`` by position.

    All fields are text (never inferred), one header line per file is
    skipped, ``"`` quotes fields, and the four null tokens become NULL.
    ``multiline`` keeps quoted line breaks but makes each file one task; turn it
    off for large files that have none. The source path is kept as
    ``source_file``.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multiline).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .csv(os.path.join(root, folder))
    )
    return df.select(*[null_token(c).alias(c) for c in columns], F.col("_metadata.file_path").alias("source_file"))


def read_listing_csv(spark: SparkSession, root: str, multiline: bool = True) -> DataFrame:
    """Monthly listing CSV files under ``root/listings`` as raw text rows with their source file."""
    return csv_scan(spark, root, "listings", "*.csv", LISTING_SOURCE_COLUMNS, multiline)


def read_reference_csv(spark: SparkSession, root: str) -> dict:
    """The landed geography and census CSV files under ``root`` as raw text rows, by input name."""
    return {
        name: csv_scan(spark, root, folder, pattern, columns)
        for name, (folder, pattern, columns) in REFERENCE_FILES.items()
    }


def write_csv_export(df: DataFrame, path: str) -> None:
    """Writes a mart as CSV in the published export format.

    Upper-case header, NULL as an empty field, dates as d/MM/yyyy and CRLF line
    ends; one file, rows in the DataFrame's order.
    """
    upper = df.select(*[F.col(c).alias(c.upper()) for c in df.columns])
    (
        upper.coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("dateFormat", "d/MM/yyyy")
        .option("lineSep", "\r\n")
        .csv(path)
    )


