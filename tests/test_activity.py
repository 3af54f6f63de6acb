"""Momentum, retention, the daily page, deliveries, silent cities and workbooks against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quotapace import jobs
from quotapace.functions.text import clean_key
from quotapace.operators import ranking
from quotapace.operators.deliveries import compare_deliveries
from quotapace.sources.schemas import SALES_EXPORT
from quotapace.sources.workbooks import read_workbooks
from quotapace.streaming.silence import business_days_later, sales_seen, silent_runs


def test_last_known_reaches_across_tasks(spark):
    """One made-up group holds nearly all rows, so its order is cut into several parts."""
    pick = random.Random(1)
    rows = [("hot" if i % 50 else "cold", i, pick.choice([None, None, None, i])) for i in range(3000)]
    pick.shuffle(rows)
    found = ranking.last_known(spark.createDataFrame(rows, "g string, at long, v long").repartition(8), ["g"], ["at"], ["v"]).collect()
    last, expected = {}, set()
    for g, at, v in sorted(rows, key=lambda r: r[1]):
        last[g] = v if v is not None else last.get(g)
        expected.add((g, at, last[g]))
    assert set(map(tuple, found)) == expected and len(found) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_estimates_are_close(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    facts = (jobs.clean_fact_rows(spark, data_dir, "signups").where("cycle_start IS NOT NULL")
             .select("cycle_start", clean_key("seller").alias("seller")).where("seller <> 'NAN'").distinct().collect())
    active = {}
    for r in facts:
        active.setdefault(r.cycle_start, set()).add(r.seller)
    rows = jobs.seller_retention_estimates(spark, data_dir).collect()
    assert {(r.cycle_start, r.later_cycle) for r in rows} == {(a, b) for a in active for b in active if a < b}
    for r in rows:
        first, later = active[r.cycle_start], active[r.later_cycle]
        assert abs(r.sellers_est - len(first)) <= max(2, 0.05 * len(first))
        assert abs(r.retained_est - len(first & later)) <= max(2, 0.05 * len(first | later))


@pytest.mark.parametrize("period", [{}, {"start": dt.date(2025, 1, 25), "end": dt.date(2026, 1, 30)}, {"end": dt.date(2025, 1, 1), "start": dt.date(2025, 2, 1)}])
def test_daily_page_shows_the_daily_table(spark, odd, period):
    page = jobs.daily_page(spark, odd, **period).collect()
    daily = {}
    for r in jobs.daily_signups_by_channel(spark, odd, **period).orderBy("day").collect():
        daily.setdefault(r.channel, []).append((r.day, r.actual))
    lines = [r for r in page if r.section != "choice"]
    assert [r.channel for r in sorted(lines, key=lambda r: r.position)] == sorted(
        set(daily) - {"Total Realizado"}, key=str.lower) + ["Total Realizado"]
    for r in lines:
        days = daily.get(r.channel, [])
        short = [f"{d:%d/%m}" for d, _ in days]
        assert r.labels == (short if len(set(short)) == len(short) else [d.isoformat() for d, _ in days])
        assert [int(c) for c in r.cells] == [int(abs(v) + 0.5) * (1 if v > 0 else -1) for _, v in days] and "-0" not in r.cells
        assert r.picked == dict(zip(r.labels, r.cells)).get("10/06", "")
    choices = sorted((r.dimension, r.position, r.value) for r in page if r.section == "choice")
    listed = sorted(map(tuple, jobs.daily_facets(spark, odd).collect()))
    assert choices == [(d, n, v) for d, own in groupby(listed, key=lambda x: x[0]) for n, (_, v) in enumerate(own, 1)]


def test_deliveries_differ_where_rows_do(spark):
    rows = [(1, "a", 1.0, "x"), (2, "a", float("nan"), None), (3, "b", 0.0, "x"), (4, "b", 2.0, " x"), (5, "c", None, "y")]
    later = [(1, "a", 1.0, "x"), (2, "a", float("nan"), None), (3, "b", 0.0, "x"), (4, "c", 2.0, "x"), (6, "c", None, "y")]
    old, new = (spark.createDataFrame(r, "row_id long, source_file string, revenue double, city string") for r in (rows, later))
    expected = {(4, "c", "changed", ("city", "source_file")), (5, "c", "removed", ()), (6, "c", "added", ())}
    assert {(*r[:3], tuple(r[3])) for r in compare_deliveries(old, new).collect()} == expected
    assert {r[2] for r in compare_deliveries(new, old).where("row_id > 4").collect()} == {"added", "removed"}
    assert compare_deliveries(old, old).count() == 0


def test_business_days_later(spark):
    days = [dt.date(2025, 6, 1) + dt.timedelta(days=n) for n in range(8)]
    for count in (1, 5, 13):
        rows = spark.createDataFrame([(d,) for d in days], "d date").select("d", business_days_later(F.col("d"), count).alias("l")).collect()
        for d, later in rows:
            passed = 0
            while passed < count:
                d += dt.timedelta(days=1)
                passed += d.weekday() != 6
            assert later == d


def silence(rows: list) -> set:
    """Day by day, which cities have not sold for five business days, and since when."""
    loads = [r[0] for r in rows]
    day, alerts, silent = min(loads), set(), {}
    while day <= max(loads):
        last = {}
        for loaded, city, sold in rows:
            if city and loaded <= day and sold <= day:
                last[city] = max(last.get(city, sold), sold)
        for city, sold in last.items():
            quiet = sum((sold + dt.timedelta(days=n)).weekday() != 6 for n in range(1, (day - sold).days + 1)) >= 5
            if quiet and not silent.get(city):
                alerts.add((city, sold, day))
            silent[city] = quiet
        day += dt.timedelta(days=1)
    return alerts


def test_silent_cities_day_by_day(spark):
    """Made-up sales of three cities with pauses, late files and dates still to come."""
    pick = random.Random(7)
    start, rows = dt.date(2025, 3, 3), []
    for n in range(120):
        loaded = start + dt.timedelta(days=pick.randrange(90))
        rows.append((loaded, pick.choice("ABC"), loaded - dt.timedelta(days=pick.choice([0, 1, 2, 8, 20, -3]))))
    rows = [r for r in rows if not (r[1] == "A" and 20 < (r[0] - start).days < 50)]
    exports = spark.createDataFrame(
        [(n, "made-up.xlsx", dt.datetime.combine(loaded, dt.time(9)), f"{sold:%d/%m/%Y}", city, *["x"] * 4, 1.0, "1")
         for n, (loaded, city, sold) in enumerate(rows)], SALES_EXPORT)
    found = silent_runs(sales_seen(exports)).collect()
    assert set(map(tuple, found)) == silence(rows) and len(found) > 3


def test_each_workbook_has_a_task_of_its_own(spark, tmp_path):
    for n in range(5):
        (tmp_path / f"{n}.xlsx").write_bytes(b"not read in this test")
    books = read_workbooks(spark, str(tmp_path))
    assert books.rdd.getNumPartitions() == 5
    assert "Exchange" not in books._jdf.queryExecution().toString()
