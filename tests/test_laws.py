"""Jobs without a SQL statement, checked by brute force, error bounds and round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotapace import jobs
from quotapace.operators.identity import seller_identities
from quotapace.plans.estimates import sample_per_file
from quotapace.sources.schemas import SALES_EXPORT


@pytest.fixture(scope="module")
def clean_signups(spark, sf001):
    rows = jobs.clean_fact_rows(spark, sf001, "signups").distinct().collect()
    return rows


def test_approx_distinct_sellers_within_bounds(spark, sf001, clean_signups):
    exact = defaultdict(set)
    counts = Counter()
    for r in clean_signups:
        if r.cycle_start is None:
            continue
        counts[(r.city, r.cycle_start)] += 1
        if r.seller is not None:
            exact[(r.city, r.cycle_start)].add(r.seller)
    got = {(r.city, r.cycle_start): r for r in jobs.approx_distinct_sellers(spark, sf001).collect()}
    assert set(got) == set(counts)
    for key, r in got.items():
        n = len(exact[key])
        assert r.rows == counts[key]
        tolerance = 1 if n < 20 else 0.05 * n
        assert abs(r.sellers_est - n) <= tolerance, (key, r.sellers_est, n)


def test_approx_revenue_quantiles_within_rank_error(spark, sf001, clean_signups):
    values = defaultdict(list)
    for r in clean_signups:
        if r.cycle_start is not None and r.revenue is not None:
            channel = "PAP" if r.channel == "EXTERNO" else r.channel
            values[(channel, r.cycle_start)].append(r.revenue)
    got = jobs.approx_revenue_quantiles(spark, sf001).collect()
    assert {(r.channel, r.cycle_start) for r in got} == set(values)
    for r in got:
        v = sorted(values[(r.channel, r.cycle_start)])
        n = len(v)
        assert r.n == n
        for p, est in ((0.5, r.p50_est), (0.9, r.p90_est)):
            positions = [i for i, x in enumerate(v) if x == est]
            assert positions, (r, p)
            best = min(abs(i - p * (n - 1)) for i in positions)
            assert best <= 0.01 * n + 1, (r, p, best)


def test_heavy_hitter_cities(spark, sf001, clean_signups):
    counts = Counter(r.city for r in clean_signups)
    n = sum(counts.values())
    got = {r.city: r.rows_est for r in jobs.approx_heavy_hitter_cities(spark, sf001).collect()}
    for city, c in counts.items():
        if c >= 0.01 * n:
            assert city in got
        if c < 0.009 * n:
            assert city not in got
    for city, est in got.items():
        assert abs(est - counts[city]) <= 0.001 * n


def test_sample_rows_for_audit_counts_and_rows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/signups.parquet")
    per_file = Counter(r.source_file for r in raw.select("row_id", "source_file").distinct().collect())
    a = jobs.sample_rows_for_audit(spark, sf001, seed=1).collect()
    b = jobs.sample_rows_for_audit(spark, sf001, seed=2).collect()
    got = Counter(r.source_file for r in a)
    for f, n in per_file.items():
        assert got[f] == max(1, round(n / 100)), f
    assert len({r.row_id for r in a}) == len(a)
    assert {r.row_id for r in a} != {r.row_id for r in b}
    assert {r.row_id for r in a} == {r.row_id for r in jobs.sample_rows_for_audit(spark, sf001,
                                                                                    seed=1).collect()}


def test_sample_inclusion_frequency_is_uniform(spark):
    # Made-up files of 250, 40 and 7 rows, copied 300 times under distinct
    # file names and row ids: each copy is an independent draw.
    sizes = {"a": 250, "b": 40, "c": 7}
    draws = 300
    rows, rid = [], 0
    for copy in range(draws):
        for name, n in sizes.items():
            for i in range(n):
                rid += 1
                rows.append((rid, f"{copy}/{name}/{i}", dt.datetime(2025, 1, 1), "01/01/2025",
                             "X", "PAP", "R", "C", "S", 1.0, "1"))
    df = spark.createDataFrame(rows, SALES_EXPORT).withColumn(
        "_slot", F.col("source_file")).withColumn(
        "source_file", F.regexp_extract("source_file", r"^(\d+/\w+)/", 1))
    picked = sample_per_file(df.drop("_slot"), seed=7, per=20).select("row_id").collect()
    slot_of = {r[0]: r[1] for r in rows}
    hits = Counter(slot_of[r.row_id].split("/", 1)[1] for r in picked)
    for name, n in sizes.items():
        k = max(1, round(n / 20))
        assert sum(v for s, v in hits.items() if s.startswith(name + "/")) == k * draws
        expected = k / n * draws
        for i in range(n):
            got = hits[f"{name}/{i}"]
            assert abs(got - expected) <= 5 * math.sqrt(expected) + 2, (name, i, got, expected)


def test_daily_anomalies_match_brute_force(spark, sf001, clean_signups):
    first, last = dt.date(2025, 1, 25), dt.date(2026, 1, 24)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    days = [d for d in days if d.weekday() != 6]
    counts = Counter()
    cities = set()
    for r in clean_signups:
        cities.add(r.city)
        if r.event_ts is not None and r.event_ts.date() in set(days):
            counts[(r.city, r.event_ts.date())] += 1
    expected = set()
    for city in cities:
        series = [counts[(city, d)] for d in days]
        mean = sum(series) / len(series)
        std = math.sqrt(sum((x - mean) ** 2 for x in series) / len(series))
        for d, x in zip(days, series):
            if x >= 5 and x > mean + 3 * std:
                expected.add((city, d))
    got = {(r.city, r.day) for r in jobs.daily_anomalies(spark, sf001).collect()}
    assert got == expected


def test_forecast_beats_run_rate(spark, sf001):
    rows = jobs.forecast_cycle_end(spark, sf001).collect()
    assert rows
    assert all(r.forecast >= 0 for r in rows)
    mae_f = sum(abs(r.forecast - r.actual) for r in rows) / len(rows)
    mae_r = sum(abs(r.run_rate - r.actual) for r in rows) / len(rows)
    assert mae_f <= mae_r


def test_split_key_candidates_match_brute_force(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/signups.parquet").dropDuplicates(["row_id"]).collect()
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in range(0x1c, 0x20))

    def clean(v):
        return "NAN" if v is None else v.strip(ws).upper()

    groups = defaultdict(Counter)
    for r in raw:
        for dim in ("city", "coordinator", "seller"):
            c = clean(getattr(r, dim))
            folded = unicodedata.normalize("NFC", c).replace("\u00a0", " ")
            groups[(dim, folded)][c] += 1
    expected = {k: (len(v), sum(v.values())) for k, v in groups.items() if len(v) >= 2}
    got = {(r.dimension, r.folded): (r.variants, r.rows)
           for r in jobs.split_key_candidates(spark, sf001).collect()}
    assert got == expected


def test_seller_identities_merge_spellings(spark):
    # Made-up sellers: one with many spellings, one found in lists alone, and cells without a name.
    cells = ["Ana Souza", "Ana Souza", " ana  souza", "\u00c1na Souza", "A\u0301na\u00a0Souza", "Ana Souza / bia lima/Ana Souza",
             "Bia Lima/", "/", "\u0301", None]
    df = spark.createDataFrame([(i, cell) for i, cell in enumerate(cells)], "row_id long, seller string")
    got = {r.spelling: tuple(r)[1:] for r in seller_identities([df, df.limit(1)]).collect()}
    ana, bia = ("ANA SOUZA", "Ana Souza"), ("BIA LIMA", "Bia Lima")
    assert got == {"Ana Souza": (*ana, 4, 1), "ana  souza": (*ana, 1, 0), "\u00c1na Souza": (*ana, 1, 0),
                   "A\u0301na\u00a0Souza": (*ana, 1, 0), "bia lima": (*bia, 1, 1), "Bia Lima": (*bia, 1, 1)}


def test_merge_equals_ingest(spark, sf001):
    merged = jobs.merge_signups_by_row_id(spark, sf001)
    ingested = jobs.ingest_signups(spark, sf001)
    assert merged.count() == ingested.count()
    assert merged.exceptAll(ingested).count() == 0
    assert ingested.exceptAll(merged).count() == 0


def test_incremental_refresh_equals_history(spark, sf001):
    inc = jobs.incremental_city_cycle_refresh(spark, sf001)
    full = jobs.city_cycle_history(spark, sf001)
    assert inc.count() == full.count()
    key = ["city", "channel", "cycle_start"]
    joined = inc.alias("a").join(full.alias("b"), key, "full")
    bad = joined.where(
        F.col("a.signups").isNull() | F.col("b.signups").isNull()
        | (F.col("a.signups") != F.col("b.signups"))
        | (F.col("a.activations") != F.col("b.activations"))
        | (F.col("a.sellers") != F.col("b.sellers"))
        | (F.abs(F.col("a.revenue") - F.col("b.revenue")) > 1e-6))
    assert bad.count() == 0


def test_save_calendar_is_idempotent(spark, sf001):
    first = jobs.save_calendar(spark, sf001).collect()
    second = jobs.save_calendar(spark, sf001).collect()
    assert len(first) == len(second) == len({r.calendar_id for r in second})
    summary = {r.calendar_id: r for r in jobs.calendar_summary(spark, sf001).collect()}
    for r in second:
        s = summary[r.calendar_id]
        assert (r.total_days, r.elapsed_days, r.remaining_days, r.day_list) == \
            (s.total_days, s.elapsed_days, s.remaining_days, s.day_list)


def test_json_export_round_trip(spark, sf001):
    report = {r.target_row_id: r.asDict() for r in jobs.signups_by_city(spark, sf001).collect()}
    exported = jobs.export_city_report_json(spark, sf001).collect()
    assert len(exported) == len(report)
    for r in exported:
        rec = json.loads(r.record)
        want = report[r.target_row_id]
        assert set(rec) == set(want) - {"target_row_id"}
        for k, v in rec.items():
            if isinstance(v, float) or isinstance(want[k], float):
                assert (v is None and want[k] is None) or math.isclose(v, want[k], rel_tol=1e-9)
            else:
                assert v == want[k]


def test_formatted_report_rows(spark, sf001):
    text = jobs.format_city_report(spark, sf001).collect()
    report = {r.target_row_id: r for r in jobs.signups_by_city(spark, sf001).collect()}
    assert len(text) == len(report)
    for r in text:
        assert r.target_text == str(int(round(report[r.target_row_id].target)))
        assert r.ticket_text is not None and "," in r.ticket_text
    totals = jobs.format_report_totals(spark, sf001).collect()
    assert len(totals) == 1


def test_daily_refresh_counts(spark, sf001):
    first = {r.report: r.rows for r in jobs.daily_report_refresh(spark, sf001).collect()}
    assert len(first) == 15
    for name, rows in first.items():
        assert rows == getattr(jobs, name)(spark, sf001).count(), name
