"""Approximate measures against exact ones, clusters against a brute-force union-find,
models against baselines, and the write jobs against full rebuilds."""

import csv
import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from staylens import queries as q
from staylens.plans import pipeline, staging, star
from staylens.sources import catalog, files
from staylens.sources.tables import Inputs


def test_approx_median_is_a_member_within_rank_error(spark, small):
    approx = {(r[0], r[1]): r for r in q.approx_median_price_by_district(spark, small).collect()}
    merged = q.merge_listing_corrections(spark, small).where("has_availability AND price IS NOT NULL")
    prices = merged.groupBy("listing_neighbourhood", "month_year").agg(F.collect_list("price").alias("p")).collect()
    assert len(prices) == len(approx)
    for r in prices:
        row = approx[(r[0], r[1])]
        values, m, n = r.p, row.approx_median_price, len(r.p)
        assert row.listings == n and m in values
        assert sum(v < m for v in values) <= n / 2 + 0.01 * n + 1
        assert sum(v > m for v in values) <= n / 2 + 0.01 * n + 1


def test_approx_distinct_hosts_close_to_exact(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    approx = {(r[0], r[1]): r.approx_hosts for r in q.approx_distinct_hosts_by_district(spark, root).collect()}
    stage = staging.stage_listings(Inputs(spark, root).listing_rows)
    exact = stage.groupBy("listing_neighbourhood", F.to_date("month_year", "MM-yyyy")).agg(F.count_distinct("host_id"))
    for district, month, n in exact.collect():
        a = approx[(district, month)]
        assert a == n if n < 100 else abs(a - n) <= 0.05 * n


def test_heavy_hosts_thresholds(spark, small):
    rows = Inputs(spark, small).listing_rows
    total = rows.count()
    counts = {r[0]: r[1] for r in rows.where("host_id IS NOT NULL").groupBy("host_id").count().collect()}
    reported = {r.host_id: r.approx_rows for r in q.approx_heavy_hosts(spark, small).collect()}
    for host, c in counts.items():
        if c >= 0.01 * total:
            assert host in reported
        if c < 0.005 * total:
            assert host not in reported
    for host, a in reported.items():
        assert abs(a - counts[host]) <= 0.001 * total


def test_host_clusters_match_union_find(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    stage = staging.stage_listings(Inputs(spark, root).listing_rows)
    known = stage.where("host_id IS NOT NULL AND host_name IS NOT NULL AND host_since IS NOT NULL AND host_neighbourhood IS NOT NULL")
    pairs = known.select("host_id", "host_name", "host_since", "host_neighbourhood").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    first = {}
    for h, *t in pairs:
        t = tuple(t)
        if t in first:
            parent[find(h)] = find(first[t])
        else:
            first[t] = h
            find(h)
    groups = {}
    for h in parent:
        groups.setdefault(find(h), []).append(h)
    expected = {h: (min(g), len(g)) for g in groups.values() if len(g) > 1 for h in g}
    actual = {r.host_id: (r.cluster_id, r.cluster_size) for r in q.host_entity_clusters(spark, root).collect()}
    assert actual == expected


def test_price_model_beats_room_type_baseline(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    merged = q.merge_listing_corrections(spark, root)
    latest = merged.agg(F.max("month_year")).first()[0]
    train = merged.where((F.col("month_year") < latest) & (F.col("price") > 0))
    overall = train.agg(F.percentile("price", 0.5)).first()[0]
    by_room = train.groupBy("room_type").agg(F.percentile("price", 0.5).alias("base"))
    scored = merged.where((F.col("month_year") == latest) & (F.col("price") > 0))
    joined = scored.join(q.price_model_by_attributes(spark, root), "listing_id").join(by_room, "room_type", "left")
    assert joined.count() == scored.count()
    err = joined.agg(
        F.percentile(F.abs(F.log("predicted_price") - F.log("price")), 0.5),
        F.percentile(F.abs(F.log(F.coalesce("base", F.lit(overall))) - F.log("price")), 0.5),
    ).first()
    assert err[0] <= 0.85 * err[1]


def test_inactivity_forecast_on_held_out_month(spark, data_root):
    from staylens.plans import history, models

    root = os.path.join(data_root, "sf0.01")
    merged = history.merge_listing_corrections(Inputs(spark, root).listing_rows)
    months = sorted(r[0] for r in merged.select("month_year").distinct().collect())
    held_out = months[-2]
    scored = models.inactivity_forecast(merged, train_until=held_out)
    active = merged.where((F.col("month_year") == held_out) & F.col("has_availability"))
    assert scored.count() == active.count()
    truth = models.listing_month_features(merged).where(F.col("month_year") == held_out).select("listing_id", "inactive_next")
    rows = scored.join(truth, "listing_id").select("probability", "inactive_next").collect()
    assert all(0.0 < r.probability < 1.0 for r in rows)
    observed = sum(r.inactive_next for r in rows) / len(rows)
    predicted = sum(r.probability for r in rows) / len(rows)
    assert abs(observed - predicted) < 0.05
    pos = [r.probability for r in rows if r.inactive_next == 1.0]
    neg = [r.probability for r in rows if r.inactive_next == 0.0]
    # Area under the ROC curve by pair counting: no worse than chance.
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.5


def test_refresh_listings_needs_geography(spark, small):
    import pytest

    with pytest.raises(RuntimeError):
        pipeline.refresh_listings(spark, Inputs(spark, small).listing_rows, catalog.new_work_dir(spark, "empty"), "none_")


def test_refresh_fact_months_equals_full_rebuild(spark, small):
    rows = Inputs(spark, small).listing_rows
    codes = staging.stage_lga_codes(Inputs(spark, small).lga_codes)
    fact_path = os.path.join(catalog.new_work_dir(spark, "test-fact"), "fact")
    since = rows.select(F.max("loaded_at")).first()[0].replace(day=1)
    old = rows.where(F.col("loaded_at") <= F.lit(since))
    pipeline.write_fact(star.fact_listing_corrected(staging.stage_listings(old), codes), fact_path)
    untouched_before = {f for f in glob.glob(fact_path + "/month_year=*/*.parquet")}
    result = pipeline.refresh_fact_months(spark, rows, codes, fact_path, since).collect()
    again = pipeline.refresh_fact_months(spark, rows, codes, fact_path, since).collect()
    assert sorted(result) == sorted(again) and result
    full = star.fact_listing_corrected(staging.stage_listings(rows), codes)
    stored = spark.read.parquet(fact_path).select(*full.columns)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0
    touched = {r.month_year.isoformat() for r in result}
    for f in untouched_before:
        if not any(m in f for m in touched):
            assert os.path.exists(f)
