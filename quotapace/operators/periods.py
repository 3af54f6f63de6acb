"""Report periods and per-cycle business days for whole tables of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotapace.functions.dates import cycle_end, cycle_start, date_range, is_sunday, window_end, window_start


def report_periods(requests: DataFrame, ts: str = "requested_at") -> DataFrame:
    """Default report windows and the containing sales cycle for each reference date."""
    as_of = F.to_date(ts)
    return requests.select(
        "preview_id",
        as_of.alias("as_of"),
        window_start(as_of).alias("window_start"),
        window_end(as_of).alias("window_end"),
        cycle_start(as_of).alias("cycle_start"),
        cycle_end(cycle_start(as_of)).alias("cycle_end"))


def cycle_business_days(cycles: DataFrame) -> DataFrame:
    """Business days of each cycle under the default rule: no Sundays, no holidays."""
    days = date_range("cycle_start", cycle_end("cycle_start"))
    return cycles.select(
        "cycle_start",
        cycle_end("cycle_start").alias("cycle_end"),
        F.size(F.filter(days, lambda d: ~is_sunday(d))).cast("long").alias("total_days"),
        F.size(F.filter(days, lambda d: is_sunday(d))).cast("long").alias("sundays"))
