"""Days on which a city's sign-ups jump far above its usual daily level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotapace.functions.dates import is_sunday

#: Default observation window: the twelve cycles of the data.
ANOMALY_FIRST_DAY = dt.date(2025, 1, 25)
ANOMALY_LAST_DAY = dt.date(2026, 1, 24)
#: A day is flagged when its count is at least this and above mean + k * std.
ANOMALY_MIN_COUNT = 5
ANOMALY_STD_FACTOR = 3.0


def business_day_count(first: dt.date, last: dt.date) -> int:
    """Non-Sunday dates in the closed range (a parameter, computed on the driver)."""
    n = (last - first).days + 1
    return sum(1 for i in range(max(n, 0)) if (first + dt.timedelta(days=i)).weekday() != 6)


def daily_anomalies(signups: DataFrame, first: dt.date = ANOMALY_FIRST_DAY,
                    last: dt.date = ANOMALY_LAST_DAY, min_count: int = ANOMALY_MIN_COUNT,
                    k: float = ANOMALY_STD_FACTOR) -> DataFrame:
    """Flag (city, day) counts far above the city's mean over every non-Sunday day.

    Days without sign-ups count as zeros; they add nothing to the sums, so
    mean and population standard deviation come from sums over the
    non-empty days and the fixed number of days, with no dense grid.
    """
    days = business_day_count(first, last)
    day = F.to_date("event_ts")
    counts = (signups.where(F.col("event_ts").isNotNull())
              .where(day.between(F.lit(first), F.lit(last)) & ~is_sunday(day))
              .groupBy("city", day.alias("day"))
              .agg(F.count(F.lit(1)).alias("count")))
    stats = (counts.groupBy("city")
             .agg(F.sum("count").alias("_s1"), F.sum(F.col("count") * F.col("count")).alias("_s2"))
             .select("city", (F.col("_s1") / F.lit(float(days))).alias("mean"),
                     F.col("_s2").cast("double").alias("_s2")))
    stats = stats.select("city", "mean", F.sqrt(F.greatest(
        F.col("_s2") / F.lit(float(days)) - F.col("mean") * F.col("mean"), F.lit(0.0))).alias("std"))
    return (counts.join(stats, "city")
            .where((F.col("count") >= min_count) & (F.col("count") > F.col("mean") + k * F.col("std")))
            .select("city", "day", "count", "mean", "std"))
