"""Reports on several reference dates against the reference SQL.

The dates cover a calendar with business days elapsed (non-null projections
and every band), a window spanning two cycles (from the 25th on), and a date
before any saved calendar (the 1-of-2 fallback).
"""

from __future__ import annotations

import datetime as dt

import pytest

from quotapace import jobs
from quotapace import reference_sql as SQL
from quotapace.plans.params import ReportParams
from tests.compare import assert_same_rows, duckdb_rows

DATES = ["2025-01-30", "2025-02-10", "2025-06-20", "2025-06-25", "2025-08-10", "2025-12-20"]


def _sql(name: str, p: ReportParams) -> str:
    a = p.as_of.isoformat()
    ws, we = (d.isoformat() for d in p.window_period())
    cs, ce = (d.isoformat() for d in p.cycle_period())
    city = {"signups_by_city": SQL.city_report_sql("clean_signups", "signup_goals", "count(*)", a, ws, we),
            "activations_by_city": SQL.city_report_sql("clean_activations", "activation_goals",
                                                       "count(volume)", a, ws, we)}
    seller = {"signups_by_seller": SQL.seller_report_sql("clean_signups", 25.0, a, ws, we),
              "activations_by_seller": SQL.seller_report_sql("clean_activations", 22.0, a, ws, we)}
    cancel = SQL.cancellations_sql(a, cs, ce)
    table = {**city, **seller, "cancellations_by_city": cancel,
             "signups_by_city_totals": SQL.city_totals_sql(city["signups_by_city"], a),
             "activations_by_city_totals": SQL.city_totals_sql(city["activations_by_city"], a),
             "signups_by_seller_totals": SQL.seller_totals_sql(seller["signups_by_seller"], 25.0, a),
             "activations_by_seller_totals": SQL.seller_totals_sql(seller["activations_by_seller"],
                                                                   22.0, a),
             "cancellations_totals": SQL.cancellation_totals_sql(cancel, a)}
    return table[name]


REPORTS = ["signups_by_city", "activations_by_city", "signups_by_seller", "activations_by_seller",
           "cancellations_by_city", "signups_by_city_totals", "activations_by_city_totals",
           "signups_by_seller_totals", "activations_by_seller_totals", "cancellations_totals"]


@pytest.mark.parametrize("as_of", DATES)
@pytest.mark.parametrize("name", REPORTS)
def test_report_on_date_matches_sql(spark, sf001, name, as_of):
    p = ReportParams(as_of=dt.date.fromisoformat(as_of))
    df = getattr(jobs, name)(spark, sf001, p)
    cols, rows = duckdb_rows(sf001, _sql(name, p))
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, rows)


def test_dates_reach_every_band(spark, sf001):
    bands = set()
    for as_of in DATES:
        p = ReportParams(as_of=dt.date.fromisoformat(as_of))
        bands |= {r.alert for r in jobs.signups_by_city(spark, sf001, p).collect()}
        bands |= {r.alert for r in jobs.cancellations_by_city(spark, sf001, p).collect()}
    assert bands == {"red", "yellow", "none"}
