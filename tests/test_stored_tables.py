"""Stored tables: upserts, streams that are stopped halfway, quarantine, and reference data from CSV files.

All rows are made up for the tests or taken from the data folder's listing rows.
"""

import os
import shutil
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from staylens import queries as q
from staylens.operators.latest import latest_per_key
from staylens.plans import history, pipeline, staging, star
from staylens.schemas import CENSUS_MEDIAN_COLUMNS, CENSUS_POPULATION_COLUMNS
from staylens.sources import files
from staylens.sources.tables import Inputs
from tests.helpers import assert_same_rows


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_upserts_in_any_order_and_repeated_give_the_same_table(spark, small, tmp_path):
    rows, table = Inputs(spark, small).listing_rows, str(tmp_path / "months")
    late = F.col("source_file").contains("/late/")
    history.upsert_listing_months(rows.where(late), table, 1)
    history.upsert_listing_months(rows.where(~late), table, 0)
    history.upsert_listing_months(rows.where(late), table, 1)
    current = history.current_listing_months(spark, table)
    assert_same_rows(rows_of(current), rows_of(history.merge_listing_corrections(rows)))
    assert rows.where(late).count() > 0


def test_quarantined_and_clean_rows_are_stored(spark, small, tmp_path):
    t = Inputs(spark, small)
    bad = pipeline.quarantine_listings(t.listing_rows, staging.stage_lga_codes(t.lga_codes), str(tmp_path))
    clean = spark.read.parquet(str(tmp_path / "clean_listings"))
    assert spark.read.parquet(str(tmp_path / "quarantined_rows")).count() == bad.count() > 0
    broken = bad.where("rule != 'repeated_row'").select("listing_id", "month_year", "source_file", "loaded_at").distinct()
    assert clean.count() + broken.count() == t.listing_rows.distinct().count()


def write(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_reference_data_from_landed_csv_files(spark, tmp_path):
    landed = str(tmp_path / "landed")
    counts = [str(n) for n in range(1, len(CENSUS_POPULATION_COLUMNS))]
    write(f"{landed}/NSW_LGA/NSW_LGA_CODE.csv", "code,name", '10050,"Alder, North"', "10060,Birch")
    write(f"{landed}/NSW_LGA/NSW_LGA_SUBURB.csv", "name,suburb", '"ALDER, NORTH",ELM', "birch,OAK", "birch,ASH")
    write(f"{landed}/Census_LGA/2016_G01_NSW.csv", ",".join(CENSUS_POPULATION_COLUMNS), "LGA10050," + ",".join(counts))
    write(f"{landed}/Census_LGA/G01.csv", "stray", "not,census")
    write(f"{landed}/Census_LGA/2016_G02_NSW.csv", ",".join(CENSUS_MEDIAN_COLUMNS), "LGA10050,35.0,2000,700,450,1800,1500,0.8,2.5")
    raw = files.read_reference_csv(spark, landed)
    result = pipeline.refresh_reference_data(spark, **raw, root=str(tmp_path / "warehouse"), prefix="csv_")
    assert dict(rows_of(result)) == {"dim_lga_suburb": 3, "dim_census_population": 1, "dim_census_medians": 1}
    assert rows_of(spark.table("csv_warehouse.dim_census_medians")) == [("10050", "LGA10050", 35, 2000, 700, 450, 1800, 1500, 1, 3)]
    assert rows_of(spark.table("csv_warehouse.dim_census_population")) == [("10050", "LGA10050", *map(int, counts))]


def test_census_population_is_staged_as_whole_numbers(spark):
    values = ["LGA10050", "95.0", None, *["7"] * (len(CENSUS_POPULATION_COLUMNS) - 3)]
    schema = ", ".join(f"{c} string" for c in CENSUS_POPULATION_COLUMNS)
    staged = staging.stage_census_population(spark.createDataFrame([tuple(values)], schema))
    assert {t for _, t in staged.dtypes[1:]} == {"bigint"}
    row = star.dim_census_population(staged).first()
    assert tuple(row)[:5] == ("10050", "LGA10050", 95, None, 7)


def test_queries_take_parameters(spark, small):
    suburb = q.census_profile(spark, small).first()
    chosen = q.census_profile(spark, small, [suburb.suburb_name.lower()])
    assert tuple(suburb) in rows_of(chosen)
    assert {r.suburb_name for r in chosen.select("suburb_name").collect()} == {suburb.suburb_name}
    assert q.listing_type_stay_ranking(spark, small, k=2).select("listing_neighbourhood").distinct().count() == 2
    everything = q.mortgage_coverage(spark, small, since=date(2000, 1, 1)).count()
    assert everything > q.mortgage_coverage(spark, small).count()
    few, many = (q.listing_price_changes(spark, small, t).count() for t in (90.0, 5.0))
    assert few < many
    early = q.neighbourhood_revenue_ranking(spark, small, anchor=date(2000, 1, 1)).count()
    assert early >= q.neighbourhood_revenue_ranking(spark, small, anchor=date(2026, 1, 1)).count()
    assert {r.position for r in q.top_hosts_by_revenue(spark, small, k=1).collect()} == {1}


def test_manifest_lists_hidden_names(spark, tmp_path):
    for path in ("a/_b.csv", "a/.c", "_d/e f%20.txt", "g"):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text("é")
    found = files.file_manifest(spark, str(tmp_path))
    assert {(r["path"], r["bytes"]) for r in found.collect()} == {("a/_b.csv", 2), ("a/.c", 2), ("_d/e f%20.txt", 2), ("g", 2)}
    assert files.file_manifest(spark, f"file://{tmp_path}/a").count() == 2


def test_many_tasks_compute_a_mart_and_its_order_stays(spark, tmp_path):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "bigint")
    mart = spark.range(0, 100, 1, 4).select("id", task("id").alias("task"))
    stored = pipeline.publish_mart(mart, pipeline.MARTS[0], str(tmp_path), "many_tasks_").collect()
    assert [r["id"] for r in stored] == list(range(100))
    assert len({r["task"] for r in stored}) == 4


def test_versions_are_dealt_by_key_before_they_are_sorted(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, None), (None, 3, "c"), (None, 1, "d")], "k int, at int, v string")
    latest = latest_per_key(rows, ["k"], "at")
    assert sorted(map(tuple, latest.collect()), key=str) == [(1, 2, "b"), (2, 1, None), (None, 3, "c")]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("Exchange hashpartitioning") :]
