"""Pace through past cycles, day by day: what was still needed, how good projections were, what reports said."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotapace.functions import metrics as M
from quotapace.functions.dates import cycle_end, date_range, is_sunday, window_end, window_start
from quotapace.functions.text import alias_values
from quotapace.operators.calendars import day_counts_by_date
from quotapace.sources.schemas import KEY_COLUMNS


def _cycle_days():
    return date_range("cycle_start", cycle_end("cycle_start"))


def _up_to(*group: str, end: int = Window.currentRow):
    """The days of one group up to ``end``; a group has a month or two of days."""
    return Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, end)


def required_daily_pace(signups: DataFrame, targets: DataFrame) -> DataFrame:
    """Sign-ups still needed per business day by every targeted (city, channel), beside those delivered."""
    dated = signups.where(F.col("cycle_start").isNotNull()).withColumn("channel", alias_values("channel"))
    daily = (dated.groupBy("city", "channel", "cycle_start", F.to_date("event_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("delivered")))
    cycles = dated.select("cycle_start").distinct().agg(F.collect_list("cycle_start").alias("_cycles"))
    grid = (targets.groupBy("city", "channel").agg(F.sum("target").alias("target"))
            .crossJoin(F.broadcast(cycles)).select("city", "channel", "target", F.explode("_cycles").alias("cycle_start"))
            .select("*", F.explode(_cycle_days()).alias("day")))
    group = ("city", "channel", "cycle_start")
    to_come = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = (grid.join(daily, [*group, "day"], "left")
            .withColumn("delivered", F.coalesce("delivered", F.lit(0)))
            .withColumn("sold_before", F.coalesce(F.sum("delivered").over(_up_to(*group, end=-1)), F.lit(0)))
            .withColumn("days_left", F.count_if(~is_sunday("day")).over(to_come))
            .where(~is_sunday("day")))
    required = F.greatest(F.col("target") - F.col("sold_before"), F.lit(0.0)) / F.col("days_left")
    return rows.select(*group, "day", "target", "sold_before", "days_left", required.alias("required"), "delivered")


def projection_backtest(signups: DataFrame) -> DataFrame:
    """Error of the run-rate projection on every business day of every cycle, summed over cities.

    ``known`` projects from all sales dated by then, ``seen`` only from those
    that had been loaded as well.
    """
    sold, loaded = F.to_date("event_ts"), F.to_date("loaded_at")
    moments = F.array(F.struct(sold.alias("day"), F.lit(1).alias("known"), F.lit(0).alias("seen")),
                      F.struct(F.greatest(sold, loaded).alias("day"), F.lit(0).alias("known"), F.lit(1).alias("seen")))
    group = ("city", "cycle_start")
    daily = (signups.where(F.col("cycle_start").isNotNull()).select(*group, F.inline(moments))
             .groupBy(*group, "day").agg(F.sum("known").alias("known"), F.sum("seen").alias("seen")))
    # Days after the cycle only tell of late loads; the sales themselves lie within.
    spine = (daily.groupBy(*group).agg(F.sum("known").alias("final"))
             .select(*group, "final", F.size(F.filter(_cycle_days(), lambda d: ~is_sunday(d))).alias("_n"), F.explode(_cycle_days()).alias("day")))
    rows = (spine.join(daily, [*group, "day"], "left")
            .withColumns({name: F.sum(F.coalesce(name, F.lit(0))).over(_up_to(*group)) for name in ("known", "seen")})
            .withColumn("business_day", F.count_if(~is_sunday("day")).over(_up_to(*group)))
            .where(~is_sunday("day")))

    def error(count: str):
        gap = F.abs(F.col(count) / F.col("business_day") * F.col("_n") - F.col("final"))
        return F.round(F.sum(gap) / F.sum("final") * 100.0, 6).alias(f"{count}_error_pct")

    return (rows.groupBy("cycle_start", "day", "business_day")
            .agg(F.count(F.lit(1)).alias("cities"), F.sum("final").alias("final"), error("known"), error("seen"))
            .select("cycle_start", "day", "business_day", "cities", "final", "known_error_pct", "seen_error_pct"))


def _report_days(signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every day of the loads with its report period, and the sales of each period with the ``day`` they enter it.

    A sale enters a report period on the day it is loaded, or on the period's
    first reference date if that is later.
    """
    bounds = signups.agg(F.min(F.to_date("loaded_at")).alias("lo"), F.max(F.to_date("loaded_at")).alias("hi"))
    dates = (bounds.where("lo IS NOT NULL").select(F.explode(F.sequence("lo", "hi")).alias("as_of"))
             .withColumns({"start": window_start("as_of"), "end": window_end("as_of")}))
    periods = dates.groupBy("start", "end").agg(F.min("as_of").alias("opens"), F.max("as_of").alias("closes"))
    # A few periods a year, held in one row; each sale lies in three of them at most.
    listed = periods.agg(F.collect_list(F.struct("start", "end", "opens", "closes")).alias("_periods"))
    at = F.col("event_ts")
    inside = F.filter("_periods", lambda p: at.between(p["start"].cast("timestamp_ntz"), p["end"].cast("timestamp_ntz")))
    sales = (signups.where(F.col("cycle_start").isNotNull()).withColumn("channel", alias_values("channel"))
             .crossJoin(F.broadcast(listed))
             .select(*KEY_COLUMNS, "seller", "revenue", F.to_date("loaded_at").alias("loaded"), F.inline(inside))
             .withColumn("day", F.greatest("loaded", "opens")).where("day <= closes"))
    return dates, sales


def goal_alert_changes(signups: DataFrame, targets: DataFrame, calendars: DataFrame) -> DataFrame:
    """Target rows whose alert band in the sign-ups by city report differs from the day before, for every past day.

    Each day is judged by what was loaded by then, so later loads change no earlier day.
    """
    dates, sales = _report_days(signups)
    gains = sales.groupBy("start", "end", *KEY_COLUMNS, F.col("day").alias("as_of")).agg(F.count("*").alias("actual"))
    # One small row per day of the history, held in one array.
    listed = dates.agg(F.collect_list(F.struct("as_of", "start", "end")).alias("_dates"))
    so_far = (Window.partitionBy("start", "end", *KEY_COLUMNS).orderBy("as_of")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    daily = (targets.select(*KEY_COLUMNS).distinct().crossJoin(F.broadcast(listed)).select(*KEY_COLUMNS, F.inline("_dates"))
             .join(gains, ["start", "end", *KEY_COLUMNS, "as_of"], "left")
             .withColumn("actual", F.coalesce(F.sum("actual").over(so_far), F.lit(0)).cast("long")))
    projected = M.projection("actual", "elapsed_days", "total_days")
    rows = (targets.withColumnRenamed("row_id", "target_row_id").join(daily, KEY_COLUMNS)
            .join(day_counts_by_date(calendars, dates), "as_of")
            .withColumn("projection", projected)
            .withColumn("attainment_pct", M.attainment_pct("projection", "target"))
            .withColumn("alert", M.goal_alert("attainment_pct")))
    before = F.lag("alert").over(Window.partitionBy("target_row_id").orderBy("as_of"))
    return (rows.withColumn("previous_alert", before).where("previous_alert <> alert")
            .select("as_of", "target_row_id", *KEY_COLUMNS, "previous_alert", "alert", "target", "actual", "projection",
                    "attainment_pct"))


def report_totals_history(signups: DataFrame, targets: DataFrame, calendars: DataFrame) -> DataFrame:
    """The totals line of the sign-ups by city report as it read on each day, from what was loaded by then.

    Each report period needs only its daily gains, which add up to the totals of each day.
    """
    dates, sales = _report_days(signups)
    by_seller = (sales.groupBy("start", "end", *KEY_COLUMNS, "seller", "day")
                 .agg(F.count(F.lit(1)).alias("actual"), F.sum("revenue").alias("revenue")))
    first = Window.partitionBy("start", "end", *KEY_COLUMNS, "seller").orderBy("day")
    new = ((F.row_number().over(first) == 1) & F.col("seller").isNotNull()).cast("int")
    gains = (by_seller.withColumn("sellers", new).groupBy("start", "end", *KEY_COLUMNS, "day")
             .agg(*[F.sum(name).alias(name) for name in ("actual", "revenue", "sellers")]))
    # A key that the sheet names twice counts twice, as in the report.
    repeats = targets.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("_times"))
    daily = (gains.join(repeats, KEY_COLUMNS).groupBy("start", "end", F.col("day").alias("as_of"))
             .agg(*[F.sum(F.col(name) * F.col("_times")).alias(name) for name in ("actual", "revenue", "sellers")]))
    so_far = Window.partitionBy("start", "end").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    goal = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0)).alias("_target"))
    rows = (dates.join(daily, ["start", "end", "as_of"], "left")
            .withColumns({name: F.coalesce(F.sum(name).over(so_far), F.lit(0)) for name in ("actual", "revenue", "sellers")})
            .join(day_counts_by_date(calendars, dates), "as_of").crossJoin(F.broadcast(goal)))
    projected = M.projection("actual", "elapsed_days", "total_days")
    return rows.select(
        "as_of", M.truncate_to_long("_target").alias("target"), F.col("actual").cast("long").alias("actual"),
        M.projected_total("actual", "elapsed_days", "total_days").alias("projection"),
        F.when(projected.isNotNull(), M.ratio_or_zero(projected, "_target") * 100.0).alias("attainment_pct"),
        M.ratio_or_zero("revenue", "actual").alias("avg_ticket"),
        M.ratio_or_zero("actual", "sellers").alias("productivity"))
