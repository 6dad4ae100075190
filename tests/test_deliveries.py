"""Deliveries, price comparisons and file jobs on small made-up inputs."""

import datetime as dt
import os

import pytest

from staylens import queries as q
from staylens.operators.latest import store_changes
from staylens.plans import  market, pipeline
from staylens.sources import catalog
from staylens.sources.files import file_manifest


def test_price_index_follows_the_same_listings_only(spark):
    months = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    rows = [(1, months[0], 100.0), (1, months[1], 110.0), (1, months[2], 121.0), (2, months[1], 900.0)]
    merged = spark.createDataFrame(
        [(listing, "A", month, True, price) for listing, month, price in rows],
        "listing_id bigint, listing_neighbourhood string, month_year date, has_availability boolean, price double",
    )
    found = {r.month_year: r for r in market.matched_price_index(merged).collect()}
    assert [found[m].matched_listings for m in months] == [0, 1, 1]
    assert found[months[0]].price_change is None
    assert [found[m].price_index for m in months] == pytest.approx([100, 110, 121])


def test_census_correlations_without_districts(spark, small):
    revenue = spark.createDataFrame([], "lga_code string, mean_monthly_revenue double")
    found = market.census_revenue_correlations(revenue, q.stage_census_population(spark, small), q.stage_census_medians(spark, small))
    rows = found.collect()
    assert len(rows) == 44 and all((r.districts, r.correlation) == (0, None) for r in rows)


def _land(folder, files):
    for path, text in files.items():
        target = folder / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(text)


def test_reference_files_are_profiled_and_bad_figures_stop_the_load(spark, tmp_path):
    files = {
        "NSW_LGA/LGA_CODE.csv": 'a,b\n"1","O""Hara, ""\n"2",NULL\n"3",\\N\n'.replace(', ""', ', x"'),
        "NSW_LGA/LGA_SUBURB.csv": "a,b\n",
        "Census_LGA/census_G01_lga.csv": "header\n" + ",".join(["LGA1"] + ["7"] * 108) + "\n",
        "Census_LGA/census_G02_lga.csv": "header\nLGA1,30,1,2,3,4,0.8,5,2.5\nLGA2,,1,2,3,4,NUL,5,2.4\n",
        "Census_LGA/G01.csv": "header\nno,figures\n",
    }
    _land(tmp_path / "landing", files)
    found = pipeline.load_reference_files(spark, str(tmp_path / "landing"), str(tmp_path / "staged")).collect()
    profile = {(r.input, r.column_name): tuple(r)[2:] for r in found}
    assert len(profile) == 122
    assert profile["lga_codes", "lga_name"] == (3, 2, 1, None)
    assert profile["lga_suburbs", "suburb_name"] == (0, 0, 0, None)
    assert profile["census_medians", "average_household_size"] == (2, 0, 2, 5)
    assert profile["census_medians", "average_num_psns_per_bedroom"] == (2, 1, 1, 1)
    assert spark.read.parquet(str(tmp_path / "staged" / "lga_codes")).where("lga_name = 'O\"Hara, x'").count() == 1
    listed = {r.path: r.bytes for r in file_manifest(spark, str(tmp_path / "landing")).collect()}
    assert listed == {path: len(text) for path, text in files.items()}
    _land(tmp_path / "landing", {"Census_LGA/census_G02_lga.csv": "header\nLGA1,many,1,2,3,4,0.8,5,2.5\n"})
    with pytest.raises(Exception, match="many"):
        pipeline.load_reference_files(spark, str(tmp_path / "landing"), str(tmp_path / "staged"))
