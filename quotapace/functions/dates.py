"""Dates, sales cycles and holiday lists as Spark column expressions.

A sales cycle runs from the 25th of one month to the 24th of the next. All
parsing is done with regular expressions and ``try_cast``, so an impossible
date (31/02/2025) becomes null instead of failing the job, and nothing
leaves the JVM.
"""

from __future__ import annotations

import calendar as _pycal
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotapace.functions.text import strip_ws

#: Day of the month on which a sales cycle starts.
CYCLE_START_DAY = 25

_TIME = r"(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?"
#: Day-first text: d/M/yyyy with an optional ' H:mm' or ' H:mm:ss'.
DAY_FIRST_SHAPE = r"^(\d{1,2})/(\d{1,2})/(\d{4})" + _TIME + "$"
#: ISO text: yyyy-M-d with an optional ' H:mm' or ' H:mm:ss'.
ISO_SHAPE = r"^(\d{4})-(\d{1,2})-(\d{1,2})" + _TIME + "$"
#: Day-first text rewritten to ISO order, the time of day carried along.
_DAY_FIRST_TO_ISO = (r"^(\d{1,2})/(\d{1,2})/(\d{4})((?: \d{1,2}:\d{2}(?::\d{2})?)?)$", "$3-$2-$1$4")
#: ISO timestamp text Spark can cast; year 0000 has no calendar date.
_ISO_TIMESTAMP = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}(?: \d{1,2}:\d{2}(?::\d{2})?)?$"
#: A holiday token: d/M/yyyy only.
HOLIDAY_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}\z"
#: A request date: yyyy-M-d only.
ISO_DATE_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}\z"
_ISO_DATE = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_ts(c) -> Column:
    """Parse an export's event date text into TIMESTAMP_NTZ.

    Accepts d/M/yyyy or yyyy-M-d (one or two digit day and month, four digit
    year), optionally followed by one space and H:mm or H:mm:ss, after
    trimming Unicode white space. Anything else, and impossible dates or
    times, give null.

    Built as one chain with no conditional branch (trim, rewrite day-first
    text to ISO order, keep only ISO-shaped text, cast), so Spark evaluates
    each step once per row and shares it with every use of the result.
    """
    iso = F.regexp_replace(strip_ws(_col(c)), _DAY_FIRST_TO_ISO[0], _DAY_FIRST_TO_ISO[1])
    return F.regexp_extract(iso, _ISO_TIMESTAMP, 0).try_cast("timestamp_ntz")


def date_shape_ok(c) -> Column:
    """True when the trimmed text has a day-first or ISO date shape."""
    s = strip_ws(_col(c))
    return s.rlike(DAY_FIRST_SHAPE) | s.rlike(ISO_SHAPE)


def parse_day_first_date(c) -> Column:
    """A d/M/yyyy token (already trimmed) as DATE; null if malformed or impossible.

    The rewrite to ISO order marks its output with '#', so text that was
    already ISO (or anything else) cannot pass the final shape check.
    """
    iso = F.regexp_replace(_col(c), r"^(\d{1,2})/(\d{1,2})/(\d{4})\z", "#$3-$2-$1")
    return F.regexp_extract(iso, r"^#((?!0000)\d{4}-\d{1,2}-\d{1,2})$", 1).try_cast("date")


def parse_iso_date(c) -> Column:
    """Exactly yyyy-M-d text (no padding) as DATE; null if malformed or impossible."""
    return F.regexp_extract(_col(c), _ISO_DATE, 0).try_cast("date")


def cycle_start(day) -> Column:
    """The 25th on or before ``day`` (a DATE or timestamp column)."""
    d = F.to_date(_col(day))
    return F.date_add(F.trunc(F.date_sub(d, CYCLE_START_DAY - 1), "MM"), CYCLE_START_DAY - 1)


def cycle_end(start) -> Column:
    """The 24th of the month after a cycle start (the day before the next 25th)."""
    return F.date_sub(F.add_months(_col(start), 1), 1)


def window_start(as_of) -> Column:
    """City reports' default start: the 25th of the month before ``as_of``'s month."""
    return F.date_add(F.add_months(F.trunc(_col(as_of), "MM"), -1), CYCLE_START_DAY - 1)


def window_end(as_of) -> Column:
    """City reports' default end: this month's 24th before the 25th, else next month's."""
    d = _col(as_of)
    first = F.trunc(d, "MM")
    return F.when(F.dayofmonth(d) < CYCLE_START_DAY, F.date_add(first, CYCLE_START_DAY - 2)) \
        .otherwise(F.date_add(F.add_months(first, 1), CYCLE_START_DAY - 2))


def is_sunday(day) -> Column:
    return F.dayofweek(_col(day)) == 1


def date_range(start, end) -> Column:
    """Every date of the closed range as an array; empty when end is before start."""
    s, e = _col(start), _col(end)
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def holiday_tokens(c) -> Column:
    """Comma-separated holiday text split into trimmed, non-empty tokens."""
    toks = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), lambda t: strip_ws(t))
    return F.filter(toks, lambda t: t != "")


def holidays_lenient(c) -> Column:
    """Valid d/M/yyyy holiday dates of the text; bad tokens are dropped."""
    return F.array_compact(F.transform(holiday_tokens(c), parse_day_first_date))


def holidays_strict(c) -> Column:
    """Holiday dates of the text, or none at all when any token is not a real d/M/yyyy date."""
    toks = holiday_tokens(c)
    ok = F.forall(toks, lambda t: parse_day_first_date(t).isNotNull())
    return F.when(ok, F.transform(toks, parse_day_first_date)).otherwise(F.array().cast("array<date>"))


def business_days(start, end, skip_sundays, exclude_holidays, holidays) -> Column:
    """The business days of a calendar as an ascending DATE array.

    Dates from start to end inclusive, without Sundays when ``skip_sundays``
    and without the ``holidays`` array when ``exclude_holidays``. Saturdays
    are business days. Evaluated row by row, so a table of calendars needs
    no shuffle.
    """
    skip, excl, hol = _col(skip_sundays), _col(exclude_holidays), _col(holidays)
    return F.filter(
        date_range(start, end),
        lambda d: ~(skip & is_sunday(d)) & ~(excl & F.coalesce(F.array_contains(hol, d), F.lit(False))),
    )


def count_before(days, as_of) -> Column:
    """How many dates of the array fall strictly before ``as_of``."""
    a = _col(as_of)
    return F.size(F.filter(_col(days), lambda d: d < a)).cast("long")


# Scalar helpers for resolving request parameters on the driver.

def py_cycle_start(d: dt.date) -> dt.date:
    if d.day >= CYCLE_START_DAY:
        return d.replace(day=CYCLE_START_DAY)
    return py_add_months(d.replace(day=1), -1).replace(day=CYCLE_START_DAY)


def py_add_months(d: dt.date, months: int) -> dt.date:
    m = d.month - 1 + months
    y = d.year + m // 12
    m = m % 12 + 1
    last = _pycal.monthrange(y, m)[1]
    return dt.date(y, m, min(d.day, last))


def py_cycle_bounds(d: dt.date) -> tuple[dt.date, dt.date]:
    start = py_cycle_start(d)
    return start, py_add_months(start, 1) - dt.timedelta(days=1)


def py_window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    first = as_of.replace(day=1)
    start = py_add_months(first, -1).replace(day=CYCLE_START_DAY)
    if as_of.day < CYCLE_START_DAY:
        end = first.replace(day=CYCLE_START_DAY - 1)
    else:
        end = py_add_months(first, 1).replace(day=CYCLE_START_DAY - 1)
    return start, end


def as_date(v) -> dt.date | None:
    if v is None or v == "":
        return None
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v).strip())
