"""Report parameters and their resolution into periods and predicates."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotapace.functions.dates import (
    as_date,
    py_add_months,
    py_cycle_bounds,
    py_cycle_start,
    py_window,
)
from quotapace.functions.text import clean_selection

#: Reference date used when a job is run without one.
DEFAULT_AS_OF = dt.date(2025, 6, 10)

#: Reference date of the page reports, in the middle of a cycle with a saved calendar.
PAGES_AS_OF = dt.date(2025, 8, 10)


@dataclass(frozen=True)
class ReportParams:
    """What a user picks for a report.

    ``start``/``end`` default per report (see ``window_period`` and
    ``cycle_period``); either can be set alone. Selection lists are cleaned
    (trimmed, upper-cased, blanks dropped); an empty list means no filter.
    Values are not aliased, so selecting 'EXTERNO' matches nothing once
    facts read EXTERNO as PAP.
    """

    as_of: dt.date = DEFAULT_AS_OF
    start: dt.date | None = None
    end: dt.date | None = None
    regions: tuple[str, ...] = field(default_factory=tuple)
    coordinators: tuple[str, ...] = field(default_factory=tuple)
    channels: tuple[str, ...] = field(default_factory=tuple)

    @staticmethod
    def of(as_of=None, start=None, end=None, regions=(), coordinators=(), channels=()) -> "ReportParams":
        return ReportParams(
            as_of=as_date(as_of) or DEFAULT_AS_OF,
            start=as_date(start), end=as_date(end),
            regions=tuple(clean_selection(regions)),
            coordinators=tuple(clean_selection(coordinators)),
            channels=tuple(clean_selection(channels)))

    def window_period(self) -> tuple[dt.date, dt.date]:
        """City and seller reports: the 25th of last month to this cycle's 24th."""
        ws, we = py_window(self.as_of)
        return self.start or ws, self.end or we

    def cycle_period(self) -> tuple[dt.date, dt.date]:
        """Cancellation report: the cycle containing ``as_of``."""
        cs, ce = py_cycle_bounds(self.as_of)
        return self.start or cs, self.end or ce


def daily_period(as_of: dt.date, start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
    """Period of the day-by-day matrix.

    No start: the cycle containing ``as_of`` (an end alone is ignored). Start
    alone: up to the 24th of the following month. End before start: start
    moves to one month before end.
    """
    if start is None:
        return py_cycle_bounds(as_of)
    if end is None:
        return start, py_add_months(start.replace(day=1), 1).replace(day=24)
    if end < start:
        return py_add_months(end, -1), end
    return start, end


def ntz(d: dt.date) -> Column:
    """Midnight of ``d`` (or the wall-clock time of a datetime) as a TIMESTAMP_NTZ literal.

    Built from ISO text: a Python datetime literal would pass through the
    session and machine time zones and could shift the wall-clock time.
    """
    if isinstance(d, dt.datetime):
        return F.lit(d.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(d).cast("timestamp_ntz")


def period_predicate(start: dt.date, end: dt.date, ts: str = "event_ts",
                     cycle: str | None = "cycle_start") -> Column:
    """start 00:00 <= ts <= end 00:00 (later times on the end day drop out).

    The implied ``cycle_start`` range is added so that a clean table stored
    partitioned by cycle reads only the cycles of the period.
    """
    pred = F.col(ts).between(ntz(start), ntz(end))
    if cycle is not None:
        pred = pred & F.col(cycle).between(F.lit(py_cycle_start(start)), F.lit(py_cycle_start(end)))
    return pred


def selection_predicate(params: ReportParams, columns: dict[str, str]) -> Column:
    """AND of IN-lists for the non-empty selections; ``columns`` maps 'regions' etc. to columns."""
    pred = F.lit(True)
    for attr, column in columns.items():
        values = getattr(params, attr)
        if values:
            pred = pred & F.col(column).isin(list(values))
    return pred
