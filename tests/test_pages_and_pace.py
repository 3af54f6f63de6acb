"""Report pages, stored requests and day-by-day pace, held against the single reports and plain counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotapace import jobs
from quotapace.functions.dates import py_add_months
from quotapace.operators.calendars import day_counts_by_date, report_day_counts
from quotapace.operators.ingest import clean_sales, distinct_rows
from quotapace.operators.ranking import running_total
from quotapace.operators.targets import clean_targets
from quotapace.plans import reports as R
from quotapace.plans.params import PAGES_AS_OF, ReportParams
from quotapace.sources.schemas import SALES_EXPORT, TARGET_SHEET
from quotapace.sources.tables import Tables
from tests.compare import assert_same_rows


def assert_same(a, b):
    assert_same_rows(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()])


@pytest.fixture(scope="module")
def facts(spark, odd):
    """Clean sign-ups of the odd tables, as plain rows."""
    return distinct_rows(clean_sales(Tables(spark, odd).signups)).where("cycle_start IS NOT NULL").collect()


def business_days(start: dt.date) -> list[dt.date]:
    length = (py_add_months(start, 1) - start).days
    return [d for d in (start + dt.timedelta(days=i) for i in range(length)) if d.weekday() != 6]


def test_every_request_reads_like_its_own_report(spark, odd):
    found = jobs.report_for_selection(spark, odd).cache()
    requests = spark.read.parquet(f"{odd}/report_requests.parquet").orderBy("request_id").collect()
    reversed_ones = [r for r in requests if r.start_date and r.end_date and r.start_date > r.end_date]
    for r in requests[:6] + reversed_ones[:1]:
        p = ReportParams.of(r.as_of, r.start_date, r.end_date, r.regions or (), r.coordinators or (), r.channels or ())
        for report in ("signups_by_city", "activations_by_city"):
            own = found.where((F.col("request_id") == r.request_id) & (F.col("report") == report))
            assert_same(own.drop("request_id", "report"), getattr(jobs, report)(spark, odd, p))


def test_day_counts_by_date(spark, odd):
    calendars = Tables(spark, odd).calendars
    days = [dt.date(2020, 1, 1), dt.date(2025, 3, 1), PAGES_AS_OF, dt.date(2026, 2, 1)]
    dates = spark.createDataFrame([(d,) for d in [*days, days[0]]], "as_of date")
    found = {r.as_of: (r.elapsed_days, r.total_days) for r in day_counts_by_date(calendars, dates).collect()}
    for day in days:
        row = report_day_counts(calendars, day).first()
        assert found.pop(day) == (row.elapsed_days, row.total_days)
    assert not found


def test_totals_history_reads_like_the_report_of_each_day(spark, odd):
    t = Tables(spark, odd)
    history = jobs.report_totals_history(spark, odd).cache()
    first, last, n = history.agg(F.min("as_of"), F.max("as_of"), F.count("*")).first()
    assert n == (last - first).days + 1
    for day in (first, dt.date(2025, 5, 24), dt.date(2025, 5, 28), PAGES_AS_OF, last):
        loaded = clean_sales(t.signups.where(F.to_date("loaded_at") <= F.lit(day)))
        days = report_day_counts(t.calendars, day)
        totals = R.city_totals(R.city_rows(loaded, clean_targets(t.signup_targets), days, ReportParams(as_of=day)), days)
        assert_same(history.where(F.col("as_of") == F.lit(day)).drop("as_of"), totals)


def test_page_rows_totals_and_choices(spark, odd):
    pages = jobs.report_pages(spark, odd).cache()
    for page in jobs.PAGES:
        report = getattr(jobs, page)(spark, odd, as_of=PAGES_AS_OF)
        own = pages.where((F.col("page") == page) & (F.col("section") == "row")).orderBy("position").collect()
        assert [r.position for r in own] == list(range(1, report.count() + 1))
        if "seller" in report.columns:
            order = sorted(report.collect(), key=lambda r: (-(r.projection or r.actual), r.seller, r.channel))
            assert [(r.name, r.channel, r.actual) for r in own] == [(r.seller, r.channel, r.actual) for r in order]
        else:
            order = report.orderBy("target_row_id" if "target_row_id" in report.columns else "city").collect()
            assert [(r.name, r.actual, r.alert) for r in own] == [(r.city, r.actual, r.alert) for r in order]
        total = pages.where((F.col("page") == page) & (F.col("section") == "total")).collect()
        name = "cancellations_totals" if page.startswith("cancel") else f"{page}_totals"
        expected = getattr(jobs, name)(spark, odd, as_of=PAGES_AS_OF).first().asDict()
        expected["target"] = expected.pop("cancel_limit", expected.get("target"))
        assert len(total) == 1
        assert {key: total[0][key] for key in expected} == pytest.approx(expected)
    choices = pages.where("page = 'signups_by_city' AND section = 'choice'").select("dimension", "value")
    assert_same(choices, jobs.signups_facets(spark, odd))


def test_display_rows_end_with_the_totals_line(spark, odd):
    rows = jobs.report_display_rows(spark, odd).collect()
    pages = defaultdict(dict)
    for row in rows:
        pages[row.page][row.position] = row
    assert set(pages) == set(jobs.PAGES[1:])
    for page, own in pages.items():
        last = own[len(own)]
        assert last.label == "Totais:" and last.channel_label is None
        assert last.attainment_text.endswith("%") and "," not in last.attainment_text
        assert all("," in own[k].attainment_text for k in range(1, len(own)))
        assert (last.ticket_text is None) == page.endswith("_by_city")
        assert (last.productivity_text is None) == page.startswith("cancel")


def test_corrections_switched_off_give_the_plain_report(spark, odd):
    off = jobs.signups_by_city_corrected(spark, odd, whole_end_day=False, merge_duplicate_targets=False,
                                         clean_sellers=False).cache()
    assert off.where("target_rows <> 1 OR reported_actual <> actual").isEmpty()
    assert_same(off.drop("target_rows", "reported_actual"), jobs.signups_by_city(spark, odd, as_of=PAGES_AS_OF))


@pytest.mark.parametrize("option, expected", [
    (None, [(1, 1, 2, 10.0, 2, 2), (2, 1, 2, 5.0, 2, 2)]),
    ("whole_end_day", [(1, 1, 2, 10.0, 3, 2), (2, 1, 2, 5.0, 3, 2)]),
    ("merge_duplicate_targets", [(1, 2, 4, 15.0, 2, 2)]),
    ("clean_sellers", [(1, 1, 2, 10.0, 2, 1), (2, 1, 2, 5.0, 2, 1)]),
])
def test_each_correction_alone(spark, option, expected):
    """Made-up sales of one seller, typed in two ways, one of them late on the last day."""
    at = dt.datetime(2025, 8, 1)
    sales = [(i, "made-up.xlsx", at, day, "A", "PAP", "R", "C", seller, 1.0, "1") for i, day, seller in
             [(1, "01/08/2025", "Ana"), (2, "24/08/2025", " ANA"), (3, "24/08/2025 10:00", "Ana"), (4, "25/08/2025", "Ana")]]
    targets = [(1, "A", "PAP", "R", "C", 10.0), (2, "a ", "Externo", "R", "C", 5.0)]
    days = spark.sql("SELECT 1L AS elapsed_days, 2L AS total_days")
    options = {name: name == option for name in ("whole_end_day", "merge_duplicate_targets", "clean_sellers")}
    rows = R.corrected_city_report(
        clean_sales(spark.createDataFrame(sales, SALES_EXPORT)), clean_targets(spark.createDataFrame(targets, TARGET_SHEET)),
        days, ReportParams(as_of=PAGES_AS_OF), **options)
    columns = ("target_row_id", "target_rows", "reported_actual", "target", "actual", "sellers")
    assert sorted(tuple(r[c] for c in columns) for r in rows.collect()) == expected


def test_required_daily_pace(spark, odd, facts):
    sold = Counter()
    for f in facts:
        sold[f.city, "PAP" if f.channel == "EXTERNO" else f.channel, f.event_ts.date()] += 1
    goals = Counter()
    for t in clean_targets(Tables(spark, odd).signup_targets).collect():
        goals[t.city, t.channel] += t.target
    expected = {}
    for (city, channel), goal in goals.items():
        for start in {f.cycle_start for f in facts}:
            days = business_days(start)
            for i, day in enumerate(days):
                before = sum(sold[city, channel, start + dt.timedelta(days=k)] for k in range((day - start).days))
                left = len(days) - i
                expected[city, channel, start, day] = (goal, before, left, max(goal - before, 0) / left, sold[city, channel, day])
    found = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.required_daily_pace(spark, odd).collect()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key]) for key in expected)


def test_projection_backtest(spark, odd, facts):
    cycles = defaultdict(lambda: defaultdict(list))
    for f in facts:
        cycles[f.cycle_start][f.city].append((f.event_ts.date(), max(f.event_ts.date(), f.loaded_at.date())))
    expected = {}
    for start, cities in cycles.items():
        days, final = business_days(start), sum(map(len, cities.values()))
        for n, day in enumerate(days, 1):
            gaps = [sum(abs(sum(s[k] <= day for s in sales) / n * len(days) - len(sales)) for sales in cities.values())
                    for k in (0, 1)]
            expected[start, day] = (n, len(cities), final, *(gap / final * 100 for gap in gaps))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.projection_backtest(spark, odd).collect()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key], abs=1e-6) for key in expected)


def test_running_total_over_many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(1000).selectExpr("id % 2 AS g", "id", "id % 7 AS n")
        found = running_total(rows, ["g"], [F.col("id").desc()], F.col("n")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == 1000
    for r in found[::97]:
        assert r.upto == sum(i % 7 for i in range(r.id, 1000) if i % 2 == r.g)
