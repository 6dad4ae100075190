"""Warnings about overdue files over a made-up manifest, with stops and restarts of the stream."""

from datetime import date, datetime

import pytest

from staylens.operators.latest import stored_changes
from staylens.streaming import deadlines

WAVES = [
    [
        ("listings/north/03_2024.csv", datetime(2024, 3, 7, 0, 0, 0)),
        ("listings/south/late/03_2024.csv", datetime(2024, 3, 8)),
        ("listings/south/13_2024.csv", datetime(2024, 3, 9)),
    ],
    [("listings/south/04_2024.csv", datetime(2024, 4, 6)), ("readme.txt", datetime(2024, 4, 7, 0, 0, 1))],
    [("listings/north/04_2024.csv", datetime(2024, 4, 9)), ("listings/south/06_2024.csv", datetime(2024, 6, 7))],
]
SCHEMA = "path string, modified_at timestamp"


def test_each_notice_is_given_once(spark, tmp_path, monkeypatch):
    landing, state, notices, checkpoint = (str(tmp_path / n) for n in ("landing", "state", "notices", "checkpoint"))
    store = deadlines.store_changes

    def stopped(changes, path, *rest):
        store(changes, path, *rest)
        if path == notices:
            raise RuntimeError("stopped after storing notices")

    for i, wave in enumerate(WAVES):
        schema = spark.createDataFrame(wave, SCHEMA)
        schema.coalesce(1).write.mode("append").parquet(landing)
        if i == 1:
            monkeypatch.setattr(deadlines, "store_changes", stopped)
            with pytest.raises(Exception, match="stopped after"):
                deadlines.watch_landed_files(spark, landing, schema.schema, state, notices, checkpoint)
            monkeypatch.setattr(deadlines, "store_changes", store)
        deadlines.watch_landed_files(spark, landing, schema.schema, state, notices, checkpoint)

    march, april, may = date(2024, 3, 1), date(2024, 4, 1), date(2024, 5, 1)
    found = {(r.region, r.month_year): (r.landed_at, r.status) for r in deadlines.overdue_files(spark, state).collect()}
    # June is due exactly when the newest file landed, so nothing is late yet.
    assert found == {
        ("north", march): (datetime(2024, 3, 7), "on_time"),
        ("north", april): (datetime(2024, 4, 9), "withdrawn"),
        ("north", may): (None, "open"),
        ("south", april): (datetime(2024, 4, 6), "on_time"),
        ("south", may): (None, "open"),
    }
    given = stored_changes(spark, notices, deadlines.NOTICE_SCHEMA).select("region", "month_year", "notice", "_load").collect()
    assert sorted(tuple(r) for r in given) == [
        ("north", april, "raised", 1),
        ("north", april, "withdrawn", 2),
        ("north", may, "raised", 2),
        ("south", may, "raised", 2),
    ]
