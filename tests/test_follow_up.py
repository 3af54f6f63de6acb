"""Sign-ups followed to their activation, alert changes, totals step by step, and the history after each load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotapace import jobs
from quotapace.functions.text import alias_values, clean_key
from quotapace.operators.calendars import report_day_counts
from quotapace.operators.ingest import clean_sales
from quotapace.operators.targets import clean_targets
from quotapace.plans import conversion
from quotapace.plans.history import city_cycle_history
from quotapace.plans.params import ReportParams, ntz
from quotapace.plans.reports import city_report
from quotapace.sources.schemas import SALES_EXPORT
from quotapace.sources.tables import Tables


def paired(spark, signups, activations):
    """Row ids of sign-ups and the activations they led to, one by one."""
    def sales(facts):
        rows = facts.where("event_ts IS NOT NULL").select(
            "city", alias_values("channel"), clean_key("seller"), F.to_date("event_ts"), "row_id").distinct().collect()
        return sorted((tuple(r) for r in rows if r[2] != "NAN"), key=lambda r: r[3:])

    free, found = {}, {}
    for city, channel, seller, day, row_id in sales(signups):
        free.setdefault((city, channel, seller), []).append((day, row_id))
        found[row_id] = None
    for city, channel, seller, day, row_id in sales(activations):
        own = free.get((city, channel, seller), [])
        for sale in own:
            if day - dt.timedelta(days=30) <= sale[0] <= day:
                own.remove(sale)
                found[sale[1]] = row_id
                break
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_activation_takes_the_oldest_free_signup(spark, data_root, folder):
    facts = [jobs.clean_fact_rows(spark, f"{data_root}/{folder}", kind) for kind in ("signups", "activations")]
    rows = jobs.signup_to_activation(spark, f"{data_root}/{folder}").collect()
    assert {r.row_id: r.activation_row_id for r in rows} == paired(spark, *facts) and len({r.row_id for r in rows}) == len(rows)
    for r in rows:
        late = (dt.date(2026, 1, 24) - r.signup_date).days > 30
        assert r.status == ("activated" if r.activation_row_id is not None else "lost" if late else "open")
        assert r.wait_days == (None if r.activation_date is None else (r.activation_date - r.signup_date).days)


def test_one_busy_seller_is_paired_like_others(spark):
    """Made-up sales of one seller, many a day, with more sign-ups than activations and then fewer."""
    def export(first, counts):
        days = [dt.date(2025, 1, 1) + dt.timedelta(days=d) for d, n in enumerate(counts) for _ in range(n)]
        return clean_sales(spark.createDataFrame(
            [(first + i, "made-up.xlsx", dt.datetime(2025, 6, 1), f"{day:%d/%m/%Y}", "A", "PAP", "R", "C", "S", 1.0, "1")
             for i, day in enumerate(days)], SALES_EXPORT))

    signups = export(0, [9, 0, 7] + [5] * 20 + [0] * 40 + [2] * 10)
    activations = export(10_000, [1] * 30 + [0] * 12 + [20] * 5 + [0, 0, 0] + [3] * 30)
    found = conversion.signup_to_activation(signups, activations).collect()
    expected = paired(spark, signups, activations)
    assert {r.row_id: r.activation_row_id for r in found} == expected
    assert None in expected.values() and len(set(expected.values())) > 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconciliation_meets_the_reports(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = {r.cycle_start: r for r in jobs.signup_totals_reconciliation(spark, data_dir).collect()}
    assert sum(r.exported for r in rows.values()) == Tables(spark, data_dir).signups.count()
    for r in rows.values():
        assert r.seller_report == r.exported - r.repeated - r.undated - r.last_day_lost
        assert r.city_report == r.seller_report - r.without_target + r.counted_again
    dated = sorted(c for c in rows if c)
    for start in (dated[0], dated[len(dated) // 2]):
        end = (start + dt.timedelta(days=31)).replace(day=24)
        period = {"start": start, "end": end}
        assert jobs.signups_by_seller_totals(spark, data_dir, **period).first().actual == rows[start].seller_report
        assert jobs.signups_by_city_totals(spark, data_dir, **period).first().actual == rows[start].city_report
        daily = jobs.daily_signups_by_channel(spark, data_dir, **period).where("channel = 'Total Realizado'")
        assert daily.agg(F.sum("actual")).first()[0] == pytest.approx(rows[start].daily_report)


def test_alert_changes_are_those_of_the_daily_reports(spark, odd):
    changes = jobs.goal_alert_changes(spark, odd).collect()
    t = Tables(spark, odd)
    facts, targets = clean_sales(t.signups), clean_targets(t.signup_targets)

    def alerts(day):
        seen = facts.where(F.col("loaded_at") < ntz(day + dt.timedelta(days=1)))
        report = city_report(seen, targets, report_day_counts(t.calendars, day), ReportParams(as_of=day))
        return {r.target_row_id: (r.alert, r.actual, r.projection) for r in report.collect()}

    busiest = max({r.as_of for r in changes}, key=lambda day: sum(r.as_of == day for r in changes))
    for day in (busiest, min(r.as_of for r in changes), max(r.as_of for r in changes)):
        before, now = alerts(day - dt.timedelta(days=1)), alerts(day)
        assert {r.target_row_id: (r.previous_alert, r.alert, r.actual, r.projection) for r in changes if r.as_of == day} == {
            row: (before[row][0], *now[row]) for row in now if now[row][0] != before[row][0]}
