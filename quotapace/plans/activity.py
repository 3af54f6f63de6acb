"""How steadily cities and sellers sell: momentum, spells of selling, and who stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotapace.functions.dates import is_sunday
from quotapace.functions.text import MISSING_TEXT, clean_key

#: Business days that a momentum looks back on.
MOMENTUM_DAYS = 10
#: Most days between two selling days of one spell.
SPELL_GAP = 14
#: Binary logarithm of the hashes a summary keeps: 16,384 of them, an error of about 1 %.
SUMMARY_SIZE = 14


def _sellers(signups: DataFrame) -> DataFrame:
    return (signups.withColumn("seller", clean_key("seller"))
            .where((F.col("seller") != MISSING_TEXT.upper()) & F.col("event_ts").isNotNull()))


def business_day_numbers(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """(day, number) for every date between the first and last of ``days``: its business day, or the next one.

    ``calendar`` is a master calendar; dates that it lacks are business days
    unless they are Sundays. Dates after the last business day have no row. The
    table has one row per date, so a single task can number it.
    """
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    dates = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    known = dates.join(calendar.select("day", "business_day"), "day", "left")
    opened = F.coalesce("business_day", ~is_sunday("day")).cast("int")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    numbered = known.select("day", opened.alias("open"), (F.coalesce(F.sum(opened).over(before), F.lit(0)) + 1).alias("number"))
    return numbered.join(numbered.agg(F.sum("open").alias("business_days")), F.col("number") <= F.col("business_days")).select(
        "day", "open", "number", "business_days")


def city_momentum(signups: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sign-ups of the last ten business days per city and business day, beside those of the ten before.

    The frames count business days, so they reach across Sundays, holidays and
    cycle ends alike. A sale on a day off counts on the next business day.
    """
    daily = (signups.where("event_ts IS NOT NULL").groupBy("city", F.to_date("event_ts").alias("day"))
             .agg(F.count("*").alias("sold")))
    numbers = business_day_numbers(daily, calendar)
    sold = daily.join(numbers, "day").groupBy("city", "number").agg(F.sum("sold").alias("sold"))
    opened = numbers.where("open = 1").select("day", "number")
    length = opened.agg(F.max("number").alias("length"))
    grid = (daily.select("city").distinct().join(F.broadcast(length.where("length > 0")))
            .select("city", F.explode(F.sequence(F.lit(1).cast("bigint"), "length")).alias("number")))
    own = Window.partitionBy("city").orderBy("number")

    def total(first: int):
        frame = own.rangeBetween(first - MOMENTUM_DAYS + 1, first)
        return F.when(F.col("number") >= MOMENTUM_DAYS - first, F.coalesce(F.sum("sold").over(frame), F.lit(0)).cast("long"))

    counted = grid.join(sold, ["city", "number"], "left").withColumns(
        {"last_ten": total(0), "previous_ten": total(-MOMENTUM_DAYS)})
    change = (F.col("last_ten") - F.col("previous_ten")) / F.nullif("previous_ten", F.lit(0)) * 100
    return counted.join(opened, "number").select("city", "day", "last_ten", "previous_ten", change.alias("change_pct"))


def seller_spells(signups: DataFrame, max_gap: int = SPELL_GAP) -> DataFrame:
    """Spells of steady selling per seller: selling days at most ``max_gap`` days apart.

    Sales shrink to one row per seller and day first, so no seller has more rows than there are days.
    """
    daily = (_sellers(signups).groupBy("seller", F.to_date("event_ts").alias("day"))
             .agg(F.count("*").alias("signups"), F.sum("revenue").alias("revenue")))
    own = Window.partitionBy("seller").orderBy("day")
    idle = F.datediff("day", F.lag("day").over(own))
    starts = daily.withColumn("idle", idle).withColumn("new", F.coalesce(F.col("idle") > max_gap, F.lit(True)))
    numbered = starts.withColumn("spell", F.count_if("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("seller", "spell")
            .agg(F.min("day").alias("spell_start"), F.max("day").alias("spell_end"), F.count("*").alias("selling_days"),
                 F.sum("signups").alias("signups"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
                 F.max(F.when(F.col("new"), F.col("idle"))).cast("long").alias("idle_before"))
            .drop("spell"))


def seller_summaries(signups: DataFrame) -> DataFrame:
    """(cycle_start, sellers): a theta sketch of the sellers active in each cycle, of bounded size."""
    active = _sellers(signups).where("cycle_start IS NOT NULL")
    return active.groupBy("cycle_start").agg(F.theta_sketch_agg("seller", F.lit(SUMMARY_SIZE)).alias("sellers"))


def retention_estimates(summaries: DataFrame) -> DataFrame:
    """For each two cycles, the sellers of the earlier one and those of them that also sold in the later one."""
    later = summaries.select(F.col("cycle_start").alias("later_cycle"), F.col("sellers").alias("_later"))
    return summaries.join(later, F.col("cycle_start") < F.col("later_cycle")).select(
        "cycle_start", "later_cycle", F.theta_sketch_estimate("sellers").alias("sellers_est"),
        F.theta_sketch_estimate(F.theta_intersection("sellers", "_later")).alias("retained_est"))
