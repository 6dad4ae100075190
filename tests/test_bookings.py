"""Booking plans, name matching and stored host summaries against plain versions; all rows are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staylens.operators.periods import join_period, open_periods
from staylens.operators.similar_names import closest_names
from staylens.plans import bookings, summaries

BOOKING = "listing_id long, booked_on date, first_night date, nights long, amount double, guest_suburb string, cancelled_on date"
START = dt.date(2024, 3, 1)


def day(n):
    return START + dt.timedelta(days=n)


def booked(spark, rows):
    """Rows of (listing, first night, nights, amount, called off)."""
    return spark.createDataFrame(
        [(x, START, day(first), nights, amount, None, START if off else None) for x, first, nights, amount, off in rows], BOOKING
    )


def test_every_row_finds_the_one_period_that_holds(spark):
    random_ = random.Random(1)
    versions = {k: sorted(random_.sample(range(0, 400), random_.randrange(1, 12))) for k in range(30)}
    periods = spark.createDataFrame([(k, day(at), f"{k}-{at}") for k, starts in versions.items() for at in starts], "k int, since date, name string")
    # One key has most of the rows, and one key no period at all.
    rows = [(i, random_.choice([5, 5, 5, *range(31), None]), random_.choice([random_.randrange(-50, 500), None])) for i in range(3000)]
    table = spark.createDataFrame([(i, k, None if at is None else day(at)) for i, k, at in rows], "i int, k int, at date")
    found = {r["i"]: r["name"] for r in join_period(table, open_periods(periods, "k", "since"), "k", "at").collect()}
    assert len(found) == len(rows)
    for i, k, at in rows:
        begun = [x for x in versions.get(k, []) if at is not None and x <= at]
        assert found[i] == (f"{k}-{begun[-1]}" if begun else None)
    assert join_period(table.limit(0), open_periods(periods, "k", "since"), "k", "at").count() == 0


def test_double_bookings_are_runs_of_nights(spark):
    random_ = random.Random(2)
    rows = [(random_.randrange(6), random_.randrange(120), random_.randrange(0, 9), float(i), random_.random() < 0.2) for i in range(150)]
    rows += [(9, 0, 3, 1.0, False), (9, 3, 2, 1.0, False), (9, 3, 2, 1.0, False), (9, 10, 400, 1.0, False), (9, 11, 1, 1.0, False)]
    cover = defaultdict(set)
    for row in set(rows):
        if not row[4] and 1 <= row[2] <= 365:
            for night in range(row[1], row[1] + row[2]):
                cover[row[0], night].add(row)
    expected = []
    for listing, night in sorted(cover):
        if len(cover[listing, night]) > 1 and len(cover.get((listing, night - 1), ())) < 2:
            last = night
            while len(cover.get((listing, last + 1), ())) > 1:
                last += 1
            run = [cover[listing, n] for n in range(night, last + 1)]
            expected.append((listing, day(night), day(last), len(set().union(*run)), max(map(len, run))))
    found = bookings.double_bookings(booked(spark, rows))
    assert len(expected) > 10 and sorted(map(tuple, found.collect())) == expected


def test_booked_nights_count_once_however_stays_overlap(spark):
    random_ = random.Random(3)
    rows = [(random_.randrange(5), random_.randrange(300), random_.choice([1, 3, 9, 40, 100]), float(i), False) for i in range(60)]
    nights, revenue = defaultdict(set), defaultdict(float)
    for listing, first, n, amount, _ in rows:
        for night in range(first, first + n):
            nights[day(night).replace(day=1)].add((listing, night))
            revenue[day(night).replace(day=1)] += amount / n
    merged = spark.createDataFrame(
        [], "listing_id long, month_year date, listing_neighbourhood string, availability_30 long, price double, has_availability boolean"
    )
    found = {r["month_year"]: r for r in bookings.dm_booked_stays(booked(spark, rows), merged).collect()}
    assert {m: r["booked_nights"] for m, r in found.items()} == {m: len(x) for m, x in nights.items()}
    assert {m: r["booked_revenue"] for m, r in found.items()} == pytest.approx(revenue)


def test_booked_revenue_adds_up_over_months_and_districts(spark):
    merged = spark.createDataFrame(
        [(1, day(0), "A", 20, 100.0, True), (1, dt.date(2024, 5, 1), "B", None, 50.0, True), (2, day(0), None, 30, None, True), (3, day(0), "A", 0, 9.0, False)],
        "listing_id long, month_year date, listing_neighbourhood string, availability_30 long, price double, has_availability boolean",
    )
    rows = [(1, 30, 2, 100.0, False), (1, 30, 2, 100.0, False), (1, 31, 1, 7.0, False), (1, 70, 1, None, False), (8, 0, 1, 5.0, False), (2, 0, 366, 9.0, False)]
    table = booked(spark, rows)
    found = {(r[0], r[1].month): tuple(r)[2:] for r in bookings.dm_booked_stays(table, merged).collect()}
    assert found == {
        ("A", 3): (1, 50.0, 10, 1000.0), ("A", 4): (1, 57.0, 0, 0.0), ("B", 5): (1, 0.0, 0, 0.0), (None, 3): (1, 5.0, 0, 0.0)
    }
    assert bookings.unusable_bookings(table).count() == 1


def test_booking_terms_are_those_of_the_day(spark):
    merged = spark.createDataFrame(
        [(1, day(0), 7, 100.0), (1, dt.date(2024, 6, 1), 8, 0.0)], "listing_id long, month_year date, host_id long, price double"
    )
    hosts = spark.createDataFrame(
        [(7, day(0), dt.date(2024, 4, 1), "old", "x", False), (7, dt.date(2024, 4, 1), None, "new", "x", True)],
        "host_id long, valid_from date, valid_to date, host_name string, host_neighbourhood string, host_is_superhost boolean",
    )
    rows = [(1, day(at), day(200), 2, 300.0, "s", None) for at in (-1, 30, 31, 31, 95)]
    found = bookings.booking_terms(spark.createDataFrame(rows, BOOKING), merged, hosts)
    assert [tuple(r)[5:] for r in found.orderBy("booked_on").collect()] == [
        (None, None, None, None, None), (7, "old", False, 100.0, 1.5), (7, "new", True, 100.0, 1.5), (8, None, None, 0.0, None)
    ]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_closest_names_equal_a_full_comparison(spark, most):
    random_ = random.Random(3)
    listed = sorted({"".join(random_.choices("abé ", k=random_.randrange(1, 9))) for _ in range(150)})
    names = sorted({"".join(random_.choices("abcé", k=random_.randrange(1, 12))) for _ in range(150)} - set(listed))
    expected = set()
    for name in names:
        edits = {x: _edits(name, x) for x in listed}
        expected |= {(name, x, n) for x, n in edits.items() if n == min(edits.values()) <= most}
    found = closest_names(*(spark.createDataFrame([(x,) for x in table], "name string") for table in (names, listed)), most)
    assert set(map(tuple, found.collect())) == expected


def test_misspelt_suburbs_are_counted_and_placed(spark):
    typed = [" BONDI ", "bondy", "Bondy", "Overseas", "NUL", "", "  ", None, "Mansly"]
    booked_ = spark.createDataFrame([(x,) for x in typed], "guest_suburb string")
    rows = spark.createDataFrame([("bondy",), ("Manly",)], "host_neighbourhood string")
    suburbs = spark.createDataFrame([("BONDI",), ("MANLY",), ("HANLY",)], "suburb_name string")
    found = bookings.suburb_name_suggestions(booked_, rows, suburbs)
    assert set(map(tuple, found.collect())) == {("bondy", "bondi", 1, 2, 1), ("mansly", "manly", 1, 1, 0), ("overseas", None, None, 1, 0)}


def test_host_summaries_answer_any_span(spark, tmp_path):
    random_ = random.Random(4)
    months = [dt.date(2024, m, 1) for m in (1, 2, 3, 5, 8, 12)]
    rows = [(random_.choice(["A", "B", None]), random_.choice(months), random_.choice([None, *range(60)])) for _ in range(400)]
    rows += [("big", months[0], i) for i in range(40_000)] + [("big", months[1], i) for i in range(20_000, 60_000)]
    table = spark.createDataFrame(rows, "listing_neighbourhood string, month_year date, host_id long")
    late = F.col("host_id") % 5 == 0
    summaries.add_host_summaries(table.where(~F.coalesce(late, F.lit(False))), str(tmp_path / "s"), 0)
    for _ in range(2):  # a load that runs again replaces itself
        summaries.add_host_summaries(table.where(late), str(tmp_path / "s"), 1)
    found = {tuple(r)[:3]: r[3] for r in summaries.rolling_distinct_hosts(spark, str(tmp_path / "s")).collect()}
    expected = defaultdict(set)
    for district, month, host in rows:
        for last in months:
            for span in (1, 3, 6, 12):
                if 0 <= last.month - month.month < span:
                    expected[district, last, span].add(host)
    assert found.keys() == expected.keys()
    for key, hosts in expected.items():
        exact = len(hosts - {None})
        assert found[key] == exact if exact < 100 else abs(found[key] - exact) < 0.05 * exact
