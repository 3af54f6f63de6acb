"""Hand-derived report cases on a tiny, made-up export.

Period and calendar: 2025-05-25 to 2025-06-24 with Sundays skipped and the
report read on 2025-06-10, so 13 of 26 business days have elapsed and every
projection is exactly twice the actual. The rows exercise padding, case,
the EXTERNO alias, both period bounds, a time of day on the end date, an
impossible date, a missing key and missing sellers and revenue.
"""

from __future__ import annotations

import datetime as dt

import pytest

from quotapace.operators.calendars import report_day_counts
from quotapace.operators.ingest import clean_cancellations, clean_sales
from quotapace.operators.targets import clean_targets
from quotapace.plans import reports as R
from quotapace.plans.daily import daily_by_channel
from quotapace.plans.params import ReportParams
from quotapace.sources.schemas import (
    CALENDARS,
    CANCELLATION_EXPORT,
    CEILING_SHEET,
    SALES_EXPORT,
    TARGET_SHEET,
)

AS_OF = dt.date(2025, 6, 10)
LOADED = dt.datetime(2025, 6, 25, 6, 0)
# Made-up sales rows: (row_id, event_date, city, channel, region, coordinator, seller, revenue, volume)
FACTS = [
    (1, "25/05/2025", " Recife ", "Externo", "Nordeste", "C1", "ana", 100.0, "1"),
    (2, "02/06/2025", "RECIFE", "PAP", "nordeste", "C1", "ANA", 120.0, None),
    (3, "24/06/2025", "recife", "pap", "Nordeste", "C1", "bia", 80.0, "2"),
    (4, "24/06/2025 10:00", "Recife", "PAP", "Nordeste", "C1", "bia", 999.0, "1"),
    (5, "03/06/2025", "Natal", "Loja", "Nordeste", "C2", "caio", 90.0, "1"),
    (6, "03/06/2025", "Natal", "Loja", "Nordeste", "C2", None, None, "1"),
    (7, "04/06/2025", "Belem", "Loja", "Norte", "C3", "caio", 70.0, "3"),
    (8, "31/02/2025", "Natal", "Loja", "Nordeste", "C2", "caio", 50.0, "1"),
    (9, "05/06/2025", None, "Web", "Sul", "C4", "duda", 60.0, "1"),
]
TARGETS = [(1, "Recife", "PAP", "Nordeste", "C1", 6.0), (2, "Natal", "Loja", "Nordeste", "C2", 5.0),
           (3, "Natal", "Web", "Nordeste", "C2", 10.0), (4, None, "Web", "Sul", "C4", 0.0)]
LIMITS = [(1, "Recife", "Nordeste", "C1", 2.0), (2, "Recife", "Nordeste", "C5", 3.0),
          (3, "Natal", "Nordeste", "C2", 4.0), (4, "Olinda", "Nordeste", "C1", 3.0)]


@pytest.fixture(scope="module")
def frames(spark):
    sales = spark.createDataFrame(
        [(r[0], "export.xlsx", LOADED, *r[1:]) for r in FACTS], SALES_EXPORT)
    cancels = spark.createDataFrame(
        [(r[0], "export.xlsx", LOADED, r[1], r[2], r[4], r[5],
          None if r[8] is None else float(r[8])) for r in FACTS], CANCELLATION_EXPORT)
    calendars = spark.createDataFrame(
        [(1, dt.datetime(2025, 6, 1, 9, 0), dt.date(2025, 5, 25), dt.date(2025, 6, 24),
          True, False, "")], CALENDARS)
    return {
        "sales": clean_sales(sales, keep_typed=True),
        "cancels": clean_cancellations(cancels),
        "targets": clean_targets(spark.createDataFrame(TARGETS, TARGET_SHEET)),
        "limits": spark.createDataFrame(LIMITS, CEILING_SHEET),
        "days": report_day_counts(calendars, AS_OF),
        "calendars": calendars,
    }


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_day_counts(frames):
    r = frames["days"].first()
    assert (r.calendar_id, r.elapsed_days, r.remaining_days, r.total_days) == (1, 13, 13, 26)


def test_signups_by_city(frames):
    rows = R.city_report(frames["sales"], frames["targets"], frames["days"],
                         ReportParams(as_of=AS_OF)).collect()
    got = {(r.city, r.channel): r for r in rows}
    assert set(got) == {("RECIFE", "PAP"), ("NATAL", "LOJA"), ("NATAL", "WEB"), ("NAN", "WEB")}
    recife = got[("RECIFE", "PAP")]
    assert (recife.actual, recife.revenue, recife.sellers) == (3, 300.0, 3)
    assert (recife.projection, recife.attainment_pct, recife.avg_ticket) == (6.0, 100.0, 100.0)
    assert (recife.below_avg, recife.alert) == (False, "none")
    natal = got[("NATAL", "LOJA")]
    assert (natal.actual, natal.revenue, natal.sellers, natal.projection) == (2, 90.0, 1, 4.0)
    assert (natal.attainment_pct, natal.avg_ticket, natal.productivity) == (80.0, 45.0, 2.0)
    assert natal.alert == "yellow"
    web = got[("NATAL", "WEB")]
    assert (web.actual, web.projection, web.alert, web.below_avg) == (0, 0.0, "red", True)
    nan = got[("NAN", "WEB")]
    assert (nan.actual, nan.attainment_pct, nan.alert) == (1, 200.0, "none")


def test_signups_by_city_totals(frames):
    rows = R.city_report(frames["sales"], frames["targets"], frames["days"],
                         ReportParams(as_of=AS_OF))
    t = R.city_totals(rows, frames["days"]).collect()
    assert len(t) == 1
    t = t[0]
    assert (t.target, t.actual, t.projection) == (21, 6, 12)
    assert round(t.attainment_pct, 2) == 57.14
    assert (round(t.avg_ticket, 2), round(t.productivity, 2)) == (75.0, 1.2)


def test_activations_by_city_counts_rows_with_volume(frames):
    rows = R.city_report(frames["sales"], frames["targets"], frames["days"],
                         ReportParams(as_of=AS_OF), count_volume=True).collect()
    recife = {(r.city, r.channel): r for r in rows}[("RECIFE", "PAP")]
    assert (recife.actual, recife.projection, recife.avg_ticket) == (2, 4.0, 150.0)
    assert round(recife.attainment_pct, 2) == 66.67
    assert round(recife.productivity, 2) == 0.67
    assert (recife.below_avg, recife.alert) == (True, "red")
    totals = R.city_totals(R.city_report(frames["sales"], frames["targets"], frames["days"],
                                         ReportParams(as_of=AS_OF), count_volume=True),
                           frames["days"]).first()
    assert (totals.target, totals.actual, totals.projection) == (21, 5, 10)
    assert round(totals.attainment_pct, 2) == 47.62


def test_signups_by_seller(frames):
    rows = R.seller_report(frames["sales"], frames["days"], ReportParams(as_of=AS_OF)).collect()
    got = {(r.seller, r.channel): r for r in rows}
    assert set(got) == {("ANA", "PAP"), ("CAIO", "LOJA"), ("BIA", "PAP"), ("DUDA", "WEB"),
                        ("NAN", "LOJA")}
    caio = got[("CAIO", "LOJA")]
    assert (caio.region, caio.coordinator, caio.actual, caio.revenue) == ("NORDESTE", "C2", 2, 160.0)
    assert (caio.projection, caio.attainment_pct, caio.below_avg) == (4.0, 16.0, False)
    assert got[("BIA", "PAP")].below_avg is True
    assert all(r.alert == "red" for r in rows)
    t = R.seller_totals(R.seller_report(frames["sales"], frames["days"],
                                        ReportParams(as_of=AS_OF)), frames["days"]).first()
    assert (t.target, t.actual, t.projection) == (125, 7, 14)
    assert (round(t.attainment_pct, 2), round(t.avg_ticket, 2), round(t.productivity, 2)) == \
        (11.2, 74.29, 1.4)


def test_activations_by_seller_goal(frames):
    rows = R.seller_report(frames["sales"], frames["days"], ReportParams(as_of=AS_OF),
                           target=22.0).collect()
    pcts = sorted({round(r.attainment_pct, 2) for r in rows})
    assert pcts == [9.09, 18.18]


def test_cancellations_by_city(frames):
    rows = R.cancellation_report(frames["cancels"], frames["limits"], frames["days"],
                                 ReportParams(as_of=AS_OF))
    got = _by(rows.collect(), "city")
    assert set(got) == {"NATAL", "OLINDA", "RECIFE"}
    assert (got["NATAL"].cancel_limit, got["NATAL"].actual, got["NATAL"].attainment_pct,
            got["NATAL"].alert) == (4.0, 2.0, 100.0, "yellow")
    assert (got["OLINDA"].actual, got["OLINDA"].alert) == (0.0, "none")
    assert (got["RECIFE"].cancel_limit, got["RECIFE"].projection, got["RECIFE"].alert) == \
        (5.0, 6.0, "red")
    t = R.cancellation_totals(rows, frames["days"]).first()
    assert (t.cancel_limit, t.actual, t.projection) == (12, 5, 10)
    assert round(t.attainment_pct, 2) == 83.33


def test_daily_keys_are_the_typed_ones_in_small_letters(spark):
    # A made-up sale of a channel whose capitals don't lead back to its small letters.
    raw = spark.createDataFrame(
        [(1, "export.xlsx", LOADED, "02/06/2025", "Recife", " Straße\u00a0Nord", None, "C1", "ana", 1.0, "1")], SALES_EXPORT)
    days = daily_by_channel(clean_sales(raw, keep_typed=True), as_of=AS_OF, channels=("straße nord",))
    assert {r.channel for r in days.collect()} == {"Straße Nord", "Total Realizado"}


def test_daily_by_channel(frames):
    rows = daily_by_channel(frames["sales"], as_of=AS_OF).collect()
    assert len(rows) == 5 * 31
    cells = {(r.channel, r.day): r.actual for r in rows if r.actual}
    assert cells == {
        ("Externo", dt.date(2025, 5, 25)): 1.0, ("Loja", dt.date(2025, 6, 3)): 2.0,
        ("Loja", dt.date(2025, 6, 4)): 3.0, ("Pap", dt.date(2025, 6, 24)): 2.0,
        ("Web", dt.date(2025, 6, 5)): 1.0,
        ("Total Realizado", dt.date(2025, 5, 25)): 1.0,
        ("Total Realizado", dt.date(2025, 6, 3)): 2.0,
        ("Total Realizado", dt.date(2025, 6, 4)): 3.0,
        ("Total Realizado", dt.date(2025, 6, 24)): 2.0,
        ("Total Realizado", dt.date(2025, 6, 5)): 1.0}


def test_zero_elapsed_days_give_null_projection(frames, spark):
    days = spark.createDataFrame([(1, 0, 26, 26)],
                                 "calendar_id BIGINT, elapsed_days BIGINT, remaining_days BIGINT, "
                                 "total_days BIGINT")
    rows = R.city_report(frames["sales"], frames["targets"], days, ReportParams(as_of=AS_OF))
    assert all(r.projection is None and r.attainment_pct is None and r.alert == "none"
               for r in rows.collect())
    t = R.city_totals(rows, days).first()
    assert t.projection is None and t.attainment_pct is None


def test_no_calendar_falls_back_to_one_and_two(frames, spark):
    days = report_day_counts(frames["calendars"], dt.date(2025, 5, 1)).first()
    assert (days.calendar_id, days.elapsed_days, days.total_days) == (None, 1, 2)


def test_empty_report_still_has_one_totals_line(frames):
    params = ReportParams(as_of=AS_OF, regions=("NOWHERE",))
    rows = R.city_report(frames["sales"], frames["targets"], frames["days"], params)
    assert rows.count() == 0
    t = R.city_totals(rows, frames["days"]).collect()
    assert len(t) == 1 and (t[0].target, t[0].actual, t[0].projection) == (0, 0, 0)
    assert (t[0].attainment_pct, t[0].avg_ticket, t[0].productivity) == (0.0, 0.0, 0.0)


def test_selection_filters_both_sides(frames):
    params = ReportParams.of(as_of=AS_OF, coordinators=[" c2 ", ""])
    rows = R.city_report(frames["sales"], frames["targets"], frames["days"], params).collect()
    assert {(r.city, r.channel) for r in rows} == {("NATAL", "LOJA"), ("NATAL", "WEB")}


def test_duplicate_target_key_repeats_actuals(frames, spark):
    dup = clean_targets(spark.createDataFrame(
        TARGETS + [(5, "Recife", "Externo", "Nordeste", "C1", 4.0)], TARGET_SHEET))
    rows = R.city_report(frames["sales"], dup, frames["days"], ReportParams(as_of=AS_OF)).collect()
    recife = [r for r in rows if r.city == "RECIFE"]
    assert sorted(r.target_row_id for r in recife) == [1, 5]
    assert all(r.actual == 3 for r in recife)


def test_daily_pivot_sort_and_lookup(frames):
    from quotapace.plans.daily import day_value_maps, lookup_day, pivot_days, sort_daily

    daily = daily_by_channel(frames["sales"], as_of=AS_OF)
    wide = {r.channel: r for r in pivot_days(daily, dt.date(2025, 5, 25), dt.date(2025, 6, 24)).collect()}
    assert wide["Loja"]["04/06"] == 3.0 and wide["Total Realizado"]["24/06"] == 2.0
    assert len(wide["Pap"]) == 1 + 31
    order = [r.channel for r in sort_daily(daily).collect()]
    assert order[0] == "Externo" and order[-1] == "Total Realizado"
    maps = day_value_maps(daily).select(
        "channel", lookup_day("by_day", "03/06").alias("v"),
        lookup_day("by_day", "01/01", "-").alias("missing")).collect()
    got = {r.channel: (r.v, r.missing) for r in maps}
    assert got["Loja"] == ("2.0", "-")


def test_display_orders(frames):
    rows = R.seller_report(frames["sales"], frames["days"], ReportParams(as_of=AS_OF))
    ordered = R.sort_sellers(rows).collect()
    assert [r.projection for r in ordered] == sorted((r.projection for r in ordered), reverse=True)
    cities = R.sort_city_rows(R.city_report(frames["sales"], frames["targets"], frames["days"],
                                            ReportParams(as_of=AS_OF))).collect()
    assert [r.target_row_id for r in cities] == [1, 2, 3, 4]
