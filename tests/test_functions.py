"""Column functions on small made-up values: cleaning, parsing, cycles, calendars, text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotapace.functions import metrics as M
from quotapace.functions.dates import (
    cycle_end,
    cycle_start,
    parse_event_ts,
    py_cycle_bounds,
    py_window,
    window_end,
    window_start,
)
from quotapace.functions.numbers import numeric_text
from quotapace.functions.text import clean_key, clean_key_lower, title_case
from quotapace.operators.calendars import calendar_preview, calendar_summary, holiday_dates
from quotapace.plans.formatting import two_places_comma, two_places_point, whole_text
from quotapace.plans.params import daily_period
from quotapace.sources.schemas import CALENDAR_PREVIEWS, CALENDARS


def _one(spark, expr, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("raw, clean", [
    (" Recife ", "RECIFE"), ("\trecife ", "RECIFE"), ("são ", "SÃO"),
    (None, "NAN"), ("Coord. Ana", "COORD. ANA"), ("", ""),
])
def test_clean_key(spark, raw, clean):
    assert _one(spark, clean_key, raw) == clean


def test_clean_key_lower_turns_inner_no_break_space_into_space(spark):
    assert _one(spark, clean_key_lower, " Porta\u00a0A Porta\u00a0") == "porta a porta"
    assert _one(spark, clean_key_lower, None) == "nan"


@pytest.mark.parametrize("text, expected", [
    ("25/05/2025", dt.datetime(2025, 5, 25)),
    ("1/6/2025", dt.datetime(2025, 6, 1)),
    (" 24/06/2025 10:00 ", dt.datetime(2025, 6, 24, 10, 0)),
    ("2025-06-03 17:40:40", dt.datetime(2025, 6, 3, 17, 40, 40)),
    ("2025-6-3", dt.datetime(2025, 6, 3)),
    ("31/02/2025", None), ("2025-13-01", None), ("01/06/25", None), ("45812", None),
    ("amanhã", None), (None, None), ("24/06/2025 25:00", None), ("24/06/2025  10:00", None),
])
def test_parse_event_ts(spark, text, expected):
    assert _one(spark, parse_event_ts, text) == expected


def test_cycle_and_window_match_python_rule_on_every_day(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(0, 3700)]
    got = spark.createDataFrame([(d,) for d in days], "d DATE").select(
        "d", cycle_start("d").alias("s"), cycle_end(cycle_start("d")).alias("e"),
        window_start("d").alias("ws"), window_end("d").alias("we")).collect()
    assert len(got) == len(days)
    for r in got:
        assert (r.s, r.e) == py_cycle_bounds(r.d), r.d
        assert (r.ws, r.we) == py_window(r.d), r.d


def test_periods_of_reference_dates():
    assert py_window(dt.date(2025, 6, 25)) == (dt.date(2025, 5, 25), dt.date(2025, 7, 24))
    assert py_cycle_bounds(dt.date(2025, 6, 25)) == (dt.date(2025, 6, 25), dt.date(2025, 7, 24))
    assert py_window(dt.date(2025, 1, 5)) == (dt.date(2024, 12, 25), dt.date(2025, 1, 24))
    assert py_window(dt.date(2025, 12, 31)) == (dt.date(2025, 11, 25), dt.date(2026, 1, 24))
    assert py_cycle_bounds(dt.date(2025, 12, 31)) == (dt.date(2025, 12, 25), dt.date(2026, 1, 24))
    assert daily_period(dt.date(2025, 6, 10), dt.date(2025, 6, 3), None) == \
        (dt.date(2025, 6, 3), dt.date(2025, 7, 24))
    assert daily_period(dt.date(2025, 6, 10), dt.date(2025, 4, 10), dt.date(2025, 3, 31)) == \
        (dt.date(2025, 2, 28), dt.date(2025, 3, 31))


@pytest.mark.parametrize("text, number", [
    ("1", 1.0), (" 2", 2.0), ("1.0", 1.0), ("-1", -1.0), ("0", 0.0),
    ("1,5", None), ("um", None), ("-", None), (None, None), ("1d", None), ("NaN", None),
])
def test_numeric_text(spark, text, number):
    assert _one(spark, numeric_text, text) == number


@pytest.mark.parametrize("text, title", [
    ("porta-a-porta", "Porta-A-Porta"), ("pap", "Pap"), ("loja 2", "Loja 2"),
    ("d'ávila", "D'Ávila"), ("", ""),
])
def test_title_case(spark, text, title):
    assert _one(spark, title_case, text) == title


@pytest.mark.parametrize("pct, goal, limit", [
    (79.99, "red", "none"), (80.0, "yellow", "none"), (99.99, "yellow", "none"),
    (100.0, "none", "yellow"), (119.99, "none", "yellow"), (119.995, "none", "red"),
    (None, "none", "none"),
])
def test_alert_bands(spark, pct, goal, limit):
    assert _one(spark, M.goal_alert, pct, "v DOUBLE") == goal
    assert _one(spark, M.limit_alert, pct, "v DOUBLE") == limit


@pytest.mark.parametrize("value, comma, point", [
    (66.666, "66,67", "66.67"), (2.675, "2,68", "2.67"), (0.125, "0,13", "0.12"),
    (1234567.5, "1234567,50", "1234567.50"), (None, None, None),
])
def test_two_place_text(spark, value, comma, point):
    assert _one(spark, two_places_comma, value, "v DOUBLE") == comma
    assert _one(spark, two_places_point, value, "v DOUBLE") == point


def test_whole_text_rounds_half_up(spark):
    assert _one(spark, whole_text, 2.5, "v DOUBLE") == "3"
    assert _one(spark, whole_text, 12.0, "v DOUBLE") == "12"


# Made-up calendar saves: (skip_sundays, holiday_flag, holidays) -> summary, preview counts.
CALENDAR_CASES = [
    (False, False, "", (31, 16, 15), (31, 16, 15)),
    (True, False, "", (26, 13, 13), (26, 13, 13)),
    (True, True, "19/06/2025, 01/06/2025", (25, 13, 12), (26, 13, 13)),
    (True, False, "19/06/2025, 01/06/2025", (26, 13, 13), (25, 13, 12)),
    (True, True, "19/06/2025, xx", (26, 13, 13), (26, 13, 13)),
    (True, False, "19/06/2025, xx", (26, 13, 13), (25, 13, 12)),
]


def test_calendar_summary_and_preview(spark):
    saved = dt.datetime(2025, 6, 10, 8, 0)
    cals = spark.createDataFrame(
        [(i, saved, dt.date(2025, 5, 25), dt.date(2025, 6, 24), s, h, txt)
         for i, (s, h, txt, _, _) in enumerate(CALENDAR_CASES)] +
        [(99, saved, dt.date(2025, 6, 24), dt.date(2025, 5, 25), True, False, "")], CALENDARS)
    summary = {r.calendar_id: r for r in calendar_summary(cals).collect()}
    for i, case in enumerate(CALENDAR_CASES):
        r = summary[i]
        assert (r.total_days, r.elapsed_days, r.remaining_days) == case[3], i
        assert len(r.day_list) == r.total_days and r.day_list == sorted(r.day_list)
    assert (summary[99].total_days, summary[99].elapsed_days, summary[99].day_list) == (0, 0, [])
    previews = spark.createDataFrame(
        [(i, saved, "2025-05-25", "2025-06-24", "true" if s else "false", "true" if h else "false", txt)
         for i, (s, h, txt, _, _) in enumerate(CALENDAR_CASES)] +
        [(98, saved, "2025-02-30", "2025-06-24", "true", "true", ""),
         (97, saved, None, "2025-06-24", "true", "true", ""),
         (96, saved, " 2025-05-25", "2025-06-24", "true", "true", "")], CALENDAR_PREVIEWS)
    got = {r.preview_id: r for r in calendar_preview(previews).collect()}
    for i, case in enumerate(CALENDAR_CASES):
        r = got[i]
        assert (r.total_days, r.elapsed_days, r.remaining_days, r.error) == (*case[4], None), i
    for bad in (98, 97, 96):
        assert (got[bad].total_days, got[bad].error) == (None, "invalid dates")


def test_holiday_dates(spark):
    saved = dt.datetime(2025, 6, 10)
    cals = spark.createDataFrame(
        [(1, saved, dt.date(2025, 5, 25), dt.date(2025, 6, 24), True, True,
          " 19/06/2025, 1/6/2025,19/06/2025, "),
         (2, saved, dt.date(2025, 5, 25), dt.date(2025, 6, 24), True, True, "19/06/2025, xx"),
         (3, saved, dt.date(2025, 5, 25), dt.date(2025, 6, 24), True, True, "31/02/2025")],
        CALENDARS)
    rows = {(r.calendar_id, r.holiday): r.strict_ok for r in holiday_dates(cals).collect()}
    assert rows == {(1, dt.date(2025, 6, 19)): True, (1, dt.date(2025, 6, 1)): True,
                    (2, dt.date(2025, 6, 19)): False}


def test_normalize_headers(spark):
    from quotapace.sources.tables import normalize_headers

    df = spark.createDataFrame([(1, "a")], "` Row_ID ` BIGINT, `CITY` STRING")
    assert normalize_headers(df).columns == ["row_id", "city"]
    clash = spark.createDataFrame([(1, 2)], "`City` BIGINT, `city ` BIGINT")
    with pytest.raises(ValueError):
        normalize_headers(clash)
