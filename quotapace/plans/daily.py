"""Day-by-day sign-up volume per channel, with a daily total line.

The long form (channel, day, actual) is the main output; a pivot with one
column per day is available as a last, display-only step. Keys are the typed
ones in small letters, and the EXTERNO alias is not applied, as in the daily
view.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotapace.functions.dates import date_range
from quotapace.functions.text import DAILY_TOTAL_LABEL, clean_key_lower, title_case
from quotapace.operators.facets import facets
from quotapace.operators.ingest import DAILY_KEYS, LOWER_KEYS, distinct_rows
from quotapace.operators.ranking import running_total
from quotapace.plans.params import DEFAULT_AS_OF, daily_period, period_predicate

DAILY_COLUMNS = ["channel", "day", "actual"]


def daily_facts(facts: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Dated clean fact rows with lower-case keys and the volume read as a number (null as 0).

    ``facts`` is what ``clean_sales`` gives with ``keep_typed``, or a table
    stored from it.
    """
    f = facts.where(F.col("event_ts").isNotNull())
    if deduplicate:
        f = distinct_rows(f, ["event_ts", "cycle_start", *DAILY_KEYS, LOWER_KEYS, "volume_num"])
    return f.select(
        "row_id", "event_ts", "cycle_start",
        *[F.coalesce(F.col(LOWER_KEYS)[k], clean_key_lower(k)).alias(k) for k in DAILY_KEYS],
        F.coalesce(F.col("volume_num"), F.lit(0.0)).alias("value"))


def daily_by_channel(facts: DataFrame, *, as_of: dt.date = DEFAULT_AS_OF,
                     start: dt.date | None = None, end: dt.date | None = None,
                     region: str | None = None, coordinator: str | None = None,
                     channels: tuple[str, ...] = (), deduplicate: bool = True) -> DataFrame:
    """Every (channel, day) of the period for each channel with a kept fact, plus daily totals.

    Days are generated per channel with ``sequence`` (a generator, not a
    join), then the per-day sums are left-joined; the total line is the
    per-day sum over channels, generated the same way so it is present even
    when nothing matched.
    """
    p_start, p_end = daily_period(as_of, start, end)
    in_period = facts.where(period_predicate(p_start, p_end))
    f = daily_facts(in_period, deduplicate=False)
    if region and region.strip():
        f = f.where(F.col("region") == region.strip().lower())
    if coordinator and coordinator.strip():
        f = f.where(F.col("coordinator") == coordinator.strip().lower())
    chosen = [c.strip().lower() for c in channels or () if c and c.strip()]
    if chosen:
        f = f.where(F.col("channel").isin(chosen))
    if deduplicate:
        # Copies are equal, so they can go last, when few columns are left to shuffle.
        f = distinct_rows(f, ["event_ts", "channel", "value"])

    daily = (f.groupBy("channel", F.to_date("event_ts").alias("day"))
             .agg(F.sum("value").alias("actual")))
    days = date_range(F.lit(p_start), F.lit(p_end))
    dense = (daily.select("channel").distinct()
             .select("channel", F.explode(days).alias("day"))
             .join(daily, ["channel", "day"], "left")
             .select(title_case("channel").alias("channel"), "day",
                     F.coalesce("actual", F.lit(0.0)).alias("actual")))
    per_day = daily.groupBy("day").agg(F.sum("actual").alias("actual"))
    spine = daily.sparkSession.range(1).select(F.explode(days).alias("day"))
    totals = (spine.join(per_day, "day", "left")
              .select(F.lit(DAILY_TOTAL_LABEL).alias("channel"), "day",
                      F.coalesce("actual", F.lit(0.0)).alias("actual")))
    return dense.unionByName(totals).select(*DAILY_COLUMNS)


def pivot_days(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Display form: one row per channel, one dd/MM column per day (ISO labels if dd/MM repeats)."""
    labels = day_labels(start, end)
    wide = (daily.withColumn("_label", F.date_format("day", "dd/MM" if labels and len(labels[0]) == 5 else "yyyy-MM-dd"))
            .groupBy("channel").pivot("_label", labels).agg(F.sum("actual")))
    return wide.fillna(0.0)


def day_labels(start: dt.date, end: dt.date) -> list[str]:
    """The period's days as dd/MM, or in ISO form if that would name two days alike."""
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    short = [d.strftime("%d/%m") for d in days]
    return short if len(set(short)) == len(short) else [d.isoformat() for d in days]


def daily_page(facts: DataFrame, label: str = "10/06", *, as_of: dt.date = DEFAULT_AS_OF, start: dt.date | None = None,
               end: dt.date | None = None, **selections) -> DataFrame:
    """The day-by-day page: a line per channel with one cell per day, the total line and the filter choices.

    ``labels`` and ``cells`` go by date, so the columns stay the same for every
    period. ``picked`` is the cell under ``label``, empty if the period has no
    such day. Choices come from all dated facts. ``section`` is 'row', 'total' or
    'choice'; positions start at 1 in each section and dimension.
    """
    labels = F.lit(day_labels(*daily_period(as_of, start, end))).cast("array<string>")
    daily = daily_by_channel(facts, as_of=as_of, start=start, end=end, **selections)
    # The total line is there even if the period has no days.
    total = daily.sparkSession.range(1).select(F.lit(DAILY_TOTAL_LABEL).alias("channel"))
    days = F.sort_array(F.collect_list(F.when(F.col("day").isNotNull(), F.struct("day", "actual"))))
    text = F.transform(days, lambda d: F.round(d["actual"]).cast("decimal(38,0)").cast("string"))
    lines = (daily.unionByName(total, allowMissingColumns=True).groupBy("channel").agg(text.alias("cells"))
             .select(F.when(F.col("channel") == DAILY_TOTAL_LABEL, "total").otherwise("row").alias("section"),
                     F.lit("").alias("dimension"), F.lower("channel").alias("order"), "channel", labels.alias("labels"), "cells",
                     F.coalesce(F.try_element_at(F.map_from_arrays(labels, "cells"), F.lit(label)), F.lit("")).alias("picked")))
    choices = facets(daily_facts(facts, deduplicate=False), ["region", "coordinator", "channel"]).select(
        F.lit("choice").alias("section"), "dimension", F.col("value").alias("order"), "value")
    # Lines and total are one list, in which the total comes last.
    listed = (lines.unionByName(choices, allowMissingColumns=True)
              .withColumn("list", F.col("dimension")).withColumn("last", F.col("section") == "total"))
    return running_total(listed, ["list"], ["last", "order"], F.lit(1)).select(
        "section", F.nullif("dimension", F.lit("")).alias("dimension"), F.col("upto").alias("position"), "channel", "labels",
        "cells", "picked", "value")


def sort_daily(daily: DataFrame) -> DataFrame:
    """Display order: channels by lower-case name, the total line last, days ascending."""
    return daily.orderBy((F.col("channel") == DAILY_TOTAL_LABEL).cast("int"),
                         F.lower("channel"), "day")


def day_value_maps(daily: DataFrame) -> DataFrame:
    """One row per channel with a map from dd/MM day label to value (the display lookup)."""
    return daily.groupBy("channel").agg(
        F.map_from_entries(F.collect_list(F.struct(F.date_format("day", "dd/MM"), F.col("actual"))))
        .alias("by_day"))


def lookup_day(values, label, default=""):
    """A day's value from a channel's map, or ``default`` when the day is not in it."""
    m = F.col(values) if isinstance(values, str) else values
    key = F.lit(label) if isinstance(label, str) else label
    return F.coalesce(F.try_element_at(m, key).cast("string"), F.lit(default))
