"""Cycle-over-cycle analyses of the clean facts.

All inputs are clean, de-duplicated fact rows. Dense grids (every target
row or coordinator in every cycle, every day of a cycle) are generated with
``explode`` over an array computed per row or in a one-row aggregate, never
with a join that pairs unrelated rows. Windows are only used over small
per-key partitions (the cycles of one city, the days of one cycle).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotapace.functions import metrics as M
from quotapace.functions.dates import cycle_end, date_range, is_sunday
from quotapace.functions.text import alias_values, clean_key
from quotapace.operators.ranking import running_total
from quotapace.plans.params import period_predicate
from quotapace.sources.schemas import KEY_COLUMNS


def _dated(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("cycle_start").isNotNull())


def _aliased(clean: DataFrame) -> DataFrame:
    return clean.withColumn("channel", alias_values("channel"))


def _cycles_array(clean: DataFrame) -> DataFrame:
    """One row holding the sorted distinct cycles of the facts (a few per year)."""
    cycles = _dated(clean).select("cycle_start").distinct()
    return cycles.agg(F.sort_array(F.collect_list("cycle_start")).alias("_cycles"))


def _signups_and_activations(signups: DataFrame, activations: DataFrame, *more: str) -> DataFrame:
    """Dated sales of both kinds with ``_s`` 1 for sign-ups and 0 for activations, which have no revenue or seller here."""
    s = _aliased(_dated(signups)).select(*KEY_COLUMNS[:2], "cycle_start", *more, "revenue", "seller",
                                         F.lit(1).alias("_s"))
    a = _aliased(_dated(activations)).select(*KEY_COLUMNS[:2], "cycle_start", *more,
                                             F.lit(None).cast("double").alias("revenue"),
                                             F.lit(None).cast("string").alias("seller"),
                                             F.lit(0).alias("_s"))
    return s.unionByName(a)


def city_cycle_history_by_load(signups: DataFrame, activations: DataFrame) -> DataFrame:
    """``city_cycle_history`` as it stood after every load, with a row for each load that touched a group.

    What a load adds to a group is counted first; the sums over loads then see
    one small row per group and load. A seller is new in the first load that names it.
    """
    group = ["city", "channel", "cycle_start"]
    by_seller = (_signups_and_activations(signups, activations, "loaded_at").groupBy(*group, "seller", "loaded_at")
                 .agg(F.sum("_s").alias("signups"), F.sum(1 - F.col("_s")).alias("activations"), F.sum("revenue").alias("revenue")))
    first = F.row_number().over(Window.partitionBy(*group, "seller").orderBy("loaded_at")) == 1
    sums = ["signups", "activations", "revenue", "sellers"]
    gains = (by_seller.withColumn("sellers", (first & F.col("seller").isNotNull()).cast("int"))
             .groupBy(*group, "loaded_at").agg(*[F.sum(name).alias(name) for name in sums]))
    so_far = Window.partitionBy(*group).orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (gains.withColumns({name: F.coalesce(F.sum(name).over(so_far), F.lit(0)) for name in sums})
            .withColumn("activation_rate", F.when(F.col("signups") > 0, F.col("activations") / F.col("signups"))))


def city_cycle_history(signups: DataFrame, activations: DataFrame) -> DataFrame:
    """Sign-ups, activations, revenue and sellers per (city, channel, cycle), in one aggregate."""
    return (_signups_and_activations(signups, activations)
            .groupBy("city", "channel", "cycle_start")
            .agg(F.sum("_s").cast("long").alias("signups"),
                 F.sum(1 - F.col("_s")).cast("long").alias("activations"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
                 F.count_distinct("seller").alias("sellers"))
            .withColumn("activation_rate",
                        F.when(F.col("signups") > 0, F.col("activations") / F.col("signups"))))


def cycle_attainment_history(signups: DataFrame, targets: DataFrame) -> DataFrame:
    """Final attainment of every sign-up target row in every cycle of the facts."""
    actual = (_aliased(_dated(signups)).groupBy(*KEY_COLUMNS, "cycle_start")
              .agg(F.count(F.lit(1)).alias("actual")))
    grid = (targets.crossJoin(F.broadcast(_cycles_array(signups)))
            .select(F.col("row_id").alias("target_row_id"), *KEY_COLUMNS, "target",
                    F.explode("_cycles").alias("cycle_start")))
    rows = grid.join(actual, [*KEY_COLUMNS, "cycle_start"], "left")
    pct = F.coalesce("actual", F.lit(0)) / M.nz("target") * 100.0
    return rows.select("target_row_id", "cycle_start", "target",
                       F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
                       pct.alias("attainment_pct"), M.goal_alert(pct).alias("alert"))


def net_adds_by_city_cycle(activations: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Activations against cancelled units per (city, cycle)."""
    a = _dated(activations).select("city", "cycle_start", F.lit(1).alias("_a"),
                                   F.lit(None).cast("double").alias("_v"))
    c = _dated(cancellations).select("city", "cycle_start", F.lit(0).alias("_a"),
                                     F.col("volume").alias("_v"))
    agg = (a.unionByName(c).groupBy("city", "cycle_start")
           .agg(F.sum("_a").cast("long").alias("activations"),
                F.coalesce(F.sum("_v"), F.lit(0.0)).alias("cancelled")))
    return agg.select(
        "city", "cycle_start", "activations", "cancelled",
        (F.col("activations") - F.col("cancelled")).alias("net_adds"),
        F.when(F.col("activations") > 0, F.col("cancelled") / F.col("activations"))
        .alias("cancel_rate"))


def cycle_over_cycle_growth(signups: DataFrame) -> DataFrame:
    """Sign-ups per city and cycle, every cycle between the first and last listed, with growth."""
    counts = (_dated(signups).groupBy("city", "cycle_start")
              .agg(F.count(F.lit(1)).alias("signups")))
    bounds = counts.agg(F.min("cycle_start").alias("_lo"), F.max("cycle_start").alias("_hi"))
    months = F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 MONTH"))
    grid = (counts.select("city").distinct().crossJoin(F.broadcast(bounds))
            .select("city", F.explode(months).alias("cycle_start")))
    w = Window.partitionBy("city").orderBy("cycle_start")
    rows = (grid.join(counts, ["city", "cycle_start"], "left")
            .select("city", "cycle_start", F.coalesce("signups", F.lit(0)).cast("long").alias("signups"))
            .withColumn("previous", F.lag("signups").over(w)))
    return rows.select(
        "city", "cycle_start", "signups", "previous",
        (F.col("signups") - F.col("previous")).alias("change"),
        F.when(F.col("previous") > 0,
               (F.col("signups") - F.col("previous")) / F.col("previous") * 100.0)
        .alias("growth_pct"))


def coordinator_rollup(signups: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Sign-ups and revenue for a period at city, coordinator, region and grand-total level.

    ``rollup`` gives no row at all for an empty input, so the grand total is
    a separate global aggregate, which always yields exactly one row.
    """
    f = signups.where(period_predicate(start, end))
    measures = [F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")]
    levels = (f.rollup("region", "coordinator", "city").agg(
        *measures, F.grouping_id().alias("_gid"))
        .where(F.col("_gid") != 7)
        .select((3 - F.col("_gid").bitwiseAND(1) - F.shiftright("_gid", 1).bitwiseAND(1)
                 - F.shiftright("_gid", 2).bitwiseAND(1)).cast("long").alias("level"),
                "region", "coordinator", "city", "rows", "revenue"))
    total = f.agg(*measures).select(F.lit(0).cast("long").alias("level"),
                                    F.lit(None).cast("string").alias("region"),
                                    F.lit(None).cast("string").alias("coordinator"),
                                    F.lit(None).cast("string").alias("city"), "rows", "revenue")
    return levels.unionByName(total)


def seller_ranking_per_cycle(signups: DataFrame, top: int = 10) -> DataFrame:
    """Top sellers by sign-ups per (cycle, channel); ties share a rank.

    rank = 1 + number of sellers of the group with more sign-ups. Instead of
    a window that sorts every seller of a group in one task, the ranks are
    computed on the histogram of sign-up counts (one row per distinct count),
    and the kept counts are joined back.
    """
    counts = (_aliased(_dated(signups))
              .withColumn("seller", clean_key("seller"))
              .where(F.col("seller") != "NAN")
              .groupBy("cycle_start", "channel", "seller")
              .agg(F.count(F.lit(1)).alias("signups")))
    hist = counts.groupBy("cycle_start", "channel", "signups").agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy("cycle_start", "channel").orderBy(F.col("signups").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (hist.withColumn("rank", (1 + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("long"))
             .where(F.col("rank") <= top).select("cycle_start", "channel", "signups", "rank"))
    return counts.join(ranks, ["cycle_start", "channel", "signups"]).select(
        "cycle_start", "channel", "seller", "signups", "rank")


def pacing_curve_daily(signups: DataFrame) -> DataFrame:
    """Cumulative sign-ups and run-rate projection of each city on each business day of its cycles.

    Each (city, cycle) gets its cycle's dates by ``explode`` (at most 31
    rows); a running sum over that small partition gives the cumulative
    count. Sunday sales count from the next business day on.
    """
    daily = (_dated(signups).groupBy("city", "cycle_start", F.to_date("event_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("_n")))
    cycle_days = date_range("cycle_start", cycle_end("cycle_start"))
    grid = (daily.select("city", "cycle_start").distinct()
            .select("city", "cycle_start", F.explode(cycle_days).alias("day"),
                    F.size(F.filter(cycle_days, lambda d: ~is_sunday(d))).cast("long").alias("total")))
    w = (Window.partitionBy("city", "cycle_start").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (grid.join(daily, ["city", "cycle_start", "day"], "left")
            .withColumn("cumulative", F.sum(F.coalesce("_n", F.lit(0))).over(w).cast("long"))
            .withColumn("elapsed", F.sum((~is_sunday("day")).cast("int")).over(w).cast("long"))
            .where(~is_sunday("day")))
    return rows.select("city", "cycle_start", "day", "cumulative", "elapsed", "total",
                       (F.col("cumulative") / F.col("elapsed") * F.col("total")).alias("projection"))


def cycle_close_restatement(signups: DataFrame) -> DataFrame:
    """How much each city's cycle count changed after the cycle closed."""
    close = F.date_add(cycle_end("cycle_start"), 1)
    agg = (_dated(signups).groupBy("city", "cycle_start")
           .agg(F.count_if(F.to_date("loaded_at") <= close).alias("at_close"),
                F.count(F.lit(1)).alias("final")))
    return agg.select(
        "city", "cycle_start", "at_close", "final",
        (F.col("final") - F.col("at_close")).alias("restated"),
        F.when(F.col("at_close") > 0,
               (F.col("final") - F.col("at_close")) / F.col("at_close") * 100.0)
        .alias("restated_pct"))


def seller_channel_mix(signups: DataFrame) -> DataFrame:
    """Each seller's sign-ups across channels, with the main channel and its share."""
    per = (_aliased(signups).withColumn("seller", clean_key("seller"))
           .where(F.col("seller") != "NAN")
           .groupBy("seller", "channel").agg(F.count(F.lit(1)).alias("_n")))
    return (per.groupBy("seller")
            .agg(F.sum("_n").cast("long").alias("signups"),
                 F.count(F.lit(1)).alias("channels"),
                 F.min_by(F.struct("channel", "_n"),
                          F.struct((-F.col("_n")).alias("k"), F.col("channel"))).alias("_main"))
            .select("seller", "signups", "channels", F.col("_main.channel").alias("main_channel"),
                    (F.col("_main._n") / F.col("signups")).alias("main_share")))


def coordinator_scorecard(signups: DataFrame, targets: DataFrame) -> DataFrame:
    """Sign-ups per coordinator and cycle against the sum of that coordinator's targets."""
    goal = targets.groupBy("coordinator").agg(F.sum("target").alias("target"))
    actual = (_dated(signups).groupBy("coordinator", "cycle_start")
              .agg(F.count(F.lit(1)).alias("actual")))
    coords = goal.select("coordinator").unionByName(
        signups.select("coordinator")).distinct()
    grid = (coords.crossJoin(F.broadcast(_cycles_array(signups)))
            .select("coordinator", F.explode("_cycles").alias("cycle_start")))
    rows = (grid.join(goal, "coordinator", "left")
            .join(actual, ["coordinator", "cycle_start"], "left")
            .select("coordinator", "cycle_start",
                    F.coalesce("target", F.lit(0.0)).alias("target"),
                    F.coalesce("actual", F.lit(0)).cast("long").alias("actual")))
    pct = F.col("actual") / M.nz("target") * 100.0
    return rows.select("coordinator", "cycle_start", "target", "actual",
                       pct.alias("attainment_pct"), M.goal_alert(pct).alias("alert"))


def revenue_percentiles_by_channel(signups: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of revenue per (channel, cycle), linearly interpolated.

    Values are counted first, and running counts over ranges of values tell
    which ones stand at the wanted positions, so no task holds a whole channel.
    """
    group = ["channel", "cycle_start"]
    counts = (_aliased(_dated(signups)).where(F.col("revenue").isNotNull())
              .groupBy(*group, "revenue").agg(F.count(F.lit(1)).alias("_n")))
    placed = running_total(counts, group, [F.col("revenue")], F.col("_n"))
    sizes = placed.groupBy(*group).agg(F.max("upto").alias("n"))

    def at(position):
        """The value at a position counted from 0; null for all other values."""
        return F.when((position < F.col("upto")) & (position >= F.col("upto") - F.col("_n")), F.col("revenue"))

    shares = {"p50": F.lit(0.5), "p90": F.lit(0.9)}
    wanted = {name: share * (F.col("n") - 1) for name, share in shares.items()}
    ends = [F.max(at(edge(position))).alias(f"_{name}_{side}") for name, position in wanted.items()
            for side, edge in (("low", F.floor), ("high", F.ceil))]
    found = placed.join(sizes, group).groupBy(*group, "n").agg(*ends)
    return found.select(*group, "n", *[
        (F.col(f"_{name}_low") + (F.col(f"_{name}_high") - F.col(f"_{name}_low")) * (position - F.floor(position)))
        .alias(name)
        for name, position in wanted.items()])
