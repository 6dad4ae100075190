"""Erased hosts against tables that are built without their rows, with an erasure that stops midway."""

import shutil

import pytest
from pyspark.sql import functions as F

from staylens.plans import erasure, staging
from staylens.sources.tables import Inputs
from tests.helpers import assert_same_rows


def test_tables_are_as_if_the_hosts_had_never_been_there(spark, small, tmp_path, monkeypatch):
    rows, codes = Inputs(spark, small).listing_rows, staging.stage_lga_codes(Inputs(spark, small).lga_codes)
    stored, expected = str(tmp_path / "stored"), str(tmp_path / "expected")
    counts = rows.where("host_id IS NOT NULL").groupBy("host_id", erasure._host_group("host_id").alias("g")).count().collect()
    largest = max(counts, key=lambda r: (r["count"], -r.host_id))
    free_of_null = rows.sparkSession.range(1).select(erasure._host_group(F.lit(None).cast("bigint"))).first()[0]
    other = next(r.g for r in counts if r.g not in (largest.g, free_of_null))
    whole_group = [r.host_id for r in counts if r.g == other]

    erasure.build_tables(rows, codes, stored)

    def stopped_in_group(left, path, emptied):
        if not left.isEmpty():
            shutil.rmtree(f"{path}/{erasure.GROUP}={largest.g}")
            raise RuntimeError("stopped between removing and replacing a group")

    def stopped_in_table(spark, target):
        shutil.rmtree(f"{target}/{erasure.HOSTS}")
        raise RuntimeError("stopped between removing and replacing a table")

    for step, stopped in (("_replace_groups", stopped_in_group), ("_build_from_groups", stopped_in_table)):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped between"):
            patch.setattr(erasure, step, stopped)
            erasure.erase_hosts(spark, codes, stored, [largest.host_id])
    erasure.erase_hosts(spark, codes, stored, [largest.host_id])
    result = {r.table_name: r for r in erasure.erase_hosts(spark, codes, stored, [*whole_group, largest.host_id, -1]).collect()}

    gone = [*whole_group, largest.host_id]
    left = rows.where(F.col("host_id").isNull() | ~F.col("host_id").isin(gone))
    erasure.build_tables(left, codes, expected)
    assert set(result) == set(erasure.TABLES)
    assert result[erasure.STAGED].rows_before == rows.count() - largest["count"]
    for name in erasure.TABLES:
        want = erasure.stored_table(spark, expected, name)
        have = erasure.stored_table(spark, stored, name).select(*want.columns)
        assert result[name].rows_after == want.count()
        assert_same_rows(have.collect(), want.collect())
