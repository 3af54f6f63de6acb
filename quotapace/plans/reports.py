"""The pacing reports: by city (sign-ups, activations), by seller, cancellations.

Every report is one lazy plan:

    clean facts -> period and selection filter -> one row per row_id
      -> aggregate by the report grain (partial + final aggregation)
      -> left join from the target rows (aggregate before join)
      -> attach the one-row business-day counts -> metrics and alert band

The aggregate side of the join has at most one row per key, so adaptive
execution broadcasts it when its measured size allows and falls back to a
shuffle join otherwise. The only explicit broadcasts are one-row tables
(day counts, the mean productivity), whose size is fixed by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotapace.functions import metrics as M
from quotapace.functions.text import alias_values, clean_key, strip_ws
from quotapace.operators.ingest import distinct_rows
from quotapace.operators.targets import clean_limits
from quotapace.plans.params import ReportParams, ntz, period_predicate, selection_predicate
from quotapace.sources.schemas import KEY_COLUMNS

CITY_REPORT_COLUMNS = [
    "target_row_id", "city", "channel", "region", "coordinator", "target", "actual", "revenue",
    "sellers", "projection", "attainment_pct", "avg_ticket", "productivity", "below_avg", "alert",
]
SELLER_REPORT_COLUMNS = [
    "seller", "channel", "region", "coordinator", "target", "actual", "revenue", "projection",
    "attainment_pct", "avg_ticket", "productivity", "below_avg", "alert",
]
CANCELLATION_REPORT_COLUMNS = [
    "city", "cancel_limit", "actual", "projection", "attainment_pct", "alert",
]
TOTALS_COLUMNS = ["target", "actual", "projection", "attainment_pct", "avg_ticket", "productivity"]

_SELECTIONS = {"regions": "region", "coordinators": "coordinator", "channels": "channel"}
_CANCEL_SELECTIONS = {"regions": "region", "coordinators": "coordinator"}
#: Places to which productivity and its mean are rounded before comparing,
#: so a row equal to the mean is not flagged by summation noise.
MEAN_COMPARE_PLACES = 9


def _one_row(df: DataFrame) -> DataFrame:
    """Mark a one-row table for broadcast; its size is fixed by construction."""
    return F.broadcast(df)


def _with_day_counts(rows: DataFrame, day_counts: DataFrame) -> DataFrame:
    counts = day_counts.select(F.col("elapsed_days").alias("_E"), F.col("total_days").alias("_T"))
    return rows.crossJoin(_one_row(counts))


def _flag_below_average(rows: DataFrame) -> DataFrame:
    """below_avg: productivity strictly under the unweighted mean of all rows.

    The mean is a global partial/final aggregate broadcast back as one row,
    not an unpartitioned window that would pull every row into one task.
    """
    mean = rows.agg(F.avg("productivity").alias("_mean"))
    return (rows.crossJoin(_one_row(mean))
            .withColumn("below_avg",
                        F.round("productivity", MEAN_COMPARE_PLACES)
                        < F.round("_mean", MEAN_COMPARE_PLACES))
            .drop("_mean"))


def report_facts(facts: DataFrame, params: ReportParams, period: tuple, columns: list[str], *,
                 alias_channel: bool = True, clean_seller: bool = False,
                 deduplicate: bool = True) -> DataFrame:
    """Facts of a report: channel alias, period and selection filters, one row per row_id.

    ``facts`` are clean rows (``clean_sales``); filtering before the
    de-duplication keeps the shuffle to the rows of the period, and only
    ``columns`` (plus ``row_id``) travel through it.
    """
    f = facts
    if alias_channel and "channel" in f.columns:
        f = f.withColumn("channel", alias_values("channel"))
    if clean_seller:
        f = f.withColumn("seller", clean_key("seller"))
    selections = _SELECTIONS if "channel" in f.columns else _CANCEL_SELECTIONS
    f = f.where(period_predicate(*period) & selection_predicate(params, selections))
    return distinct_rows(f, columns) if deduplicate else f.select("row_id", *columns)


def with_city_metrics(rows: DataFrame) -> DataFrame:
    """Fill missing actuals and add projection and ratios; ``rows`` carry their day counts as _E and _T."""
    filled = rows.withColumns({
        "target": F.coalesce("target", F.lit(0.0)),
        "actual": F.coalesce("actual", F.lit(0)).cast("long"),
        "revenue": F.coalesce("revenue", F.lit(0.0)),
        "sellers": F.coalesce("sellers", F.lit(0)).cast("long")})
    proj = M.projection("actual", "_E", "_T")
    return filled.withColumns({
        "projection": proj,
        "attainment_pct": M.attainment_pct(proj, "target"),
        "avg_ticket": M.avg_ticket("revenue", "actual"),
        "productivity": M.productivity("actual", "sellers")})


def city_rows(facts: DataFrame, targets: DataFrame, day_counts: DataFrame,
              params: ReportParams = ReportParams(), *, count_volume: bool = False,
              deduplicate: bool = True) -> DataFrame:
    """One row per target row with actuals, projection and ratios: all that the totals line needs.

    ``targets`` are clean target rows (``clean_targets``). ``actual`` counts
    matching facts, or with ``count_volume`` only those whose raw volume is
    present. Facts with no target row vanish; repeated target keys repeat
    their actuals, as the sheets are read.
    """
    needed = [*KEY_COLUMNS, "seller", "revenue"] + (["volume"] if count_volume else [])
    f = report_facts(facts, params, params.window_period(), needed, deduplicate=deduplicate)
    actual = F.count("volume") if count_volume else F.count(F.lit(1))
    agg = f.groupBy(*KEY_COLUMNS).agg(
        actual.alias("actual"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("seller").alias("sellers"))
    t = (targets.where(selection_predicate(params, _SELECTIONS))
         .select(F.col("row_id").alias("target_row_id"), *KEY_COLUMNS, "target"))
    return with_city_metrics(_with_day_counts(t.join(agg, KEY_COLUMNS, "left"), day_counts))


def city_report(facts: DataFrame, targets: DataFrame, day_counts: DataFrame,
                params: ReportParams = ReportParams(), *, count_volume: bool = False,
                deduplicate: bool = True) -> DataFrame:
    """``city_rows`` with the below-average flag and the alert band."""
    rows = city_rows(facts, targets, day_counts, params, count_volume=count_volume, deduplicate=deduplicate)
    return (_flag_below_average(rows).withColumn("alert", M.goal_alert("attainment_pct"))
            .select(*CITY_REPORT_COLUMNS))


def corrected_city_report(facts: DataFrame, targets: DataFrame, day_counts: DataFrame,
                          params: ReportParams = ReportParams(), *, whole_end_day: bool = True,
                          merge_duplicate_targets: bool = True, clean_sellers: bool = True) -> DataFrame:
    """The city report without its known distortions, each correction with its own switch.

    ``whole_end_day`` counts sales of the last day whatever their time,
    ``merge_duplicate_targets`` makes one row of target rows with equal keys,
    and ``clean_sellers`` counts a seller typed in several ways once.
    ``reported_actual`` is what the plain report shows for the same rows.
    """
    start, end = params.window_period()
    last = end + dt.timedelta(days=1)
    in_time = F.col("event_ts") < ntz(last) if whole_end_day else F.col("event_ts") <= ntz(end)
    f = distinct_rows(
        facts.withColumn("channel", alias_values("channel"))
        .where(period_predicate(start, last) & in_time & selection_predicate(params, _SELECTIONS)),
        [*KEY_COLUMNS, "event_ts", "seller", "revenue"])
    seller = F.upper(strip_ws("seller")) if clean_sellers else F.col("seller")
    agg = f.groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("actual"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct(seller).alias("sellers"),
        F.sum((F.col("event_ts") <= ntz(end)).cast("int")).alias("_reported"))
    t = targets.where(selection_predicate(params, _SELECTIONS))
    grain = KEY_COLUMNS if merge_duplicate_targets else ["row_id", *KEY_COLUMNS]
    t = t.groupBy(*grain).agg(F.min(t["row_id"]).alias("target_row_id"), F.count(F.lit(1)).alias("target_rows"),
                              F.sum("target").alias("target"))
    rows = with_city_metrics(_with_day_counts(t.join(agg, KEY_COLUMNS, "left"), day_counts)).withColumn(
        "reported_actual", F.coalesce(F.col("_reported") * F.col("target_rows"), F.lit(0)))
    head = ["target_row_id", *KEY_COLUMNS]
    return (_flag_below_average(rows).withColumn("alert", M.goal_alert("attainment_pct"))
            .select(*head, "target_rows", "reported_actual", *CITY_REPORT_COLUMNS[len(head):]))


def city_totals(rows: DataFrame, day_counts: DataFrame) -> DataFrame:
    """Totals line of a city report: truncated sums and ratios of sums (exactly one row)."""
    sums = rows.agg(
        F.sum("target").alias("_target"),
        F.sum("actual").alias("_actual"),
        F.sum("projection").alias("_proj"),
        F.sum("revenue").alias("_revenue"),
        F.sum("sellers").alias("_sellers"))
    t = _with_day_counts(sums, day_counts)
    has_days = F.col("_E") > 0
    actual = F.coalesce("_actual", F.lit(0))
    target = F.coalesce("_target", F.lit(0.0))
    return t.select(
        M.truncate_to_long(target).alias("target"),
        actual.cast("long").alias("actual"),
        M.projected_total(actual, "_E", "_T").alias("projection"),
        F.when(has_days, M.ratio_or_zero(F.coalesce("_proj", F.lit(0.0)), target) * 100.0)
        .alias("attainment_pct"),
        M.ratio_or_zero(F.coalesce("_revenue", F.lit(0.0)), actual).alias("avg_ticket"),
        M.ratio_or_zero(actual, F.coalesce("_sellers", F.lit(0))).alias("productivity"))


def seller_rows(facts: DataFrame, day_counts: DataFrame, params: ReportParams = ReportParams(),
                *, target: float = M.SIGNUP_SELLER_TARGET, deduplicate: bool = True) -> DataFrame:
    """One row per cleaned (seller, channel) against a fixed goal: all that the totals line needs.

    Region and coordinator are those of the group's first exported row
    (smallest ``row_id``). The facts are first combined by place, which is a
    hash aggregate; only its few rows per seller go through ``min_by``.
    """
    f = report_facts(facts, params, params.window_period(),
                     ["seller", "channel", "region", "coordinator", "revenue"], clean_seller=True,
                     deduplicate=deduplicate)
    places = f.groupBy("seller", "channel", "region", "coordinator").agg(
        F.count(F.lit(1)).alias("actual"), F.sum("revenue").alias("revenue"), F.min("row_id").alias("row_id"))
    rows = (places.groupBy("seller", "channel")
            .agg(F.sum("actual").alias("actual"),
                 F.sum("revenue").alias("revenue"),
                 F.min_by(F.struct("region", "coordinator"), F.col("row_id")).alias("_first"))
            .select("seller", "channel", "_first.region", "_first.coordinator",
                    F.lit(float(target)).alias("target"),
                    F.col("actual").cast("long").alias("actual"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))
    rows = _with_day_counts(rows, day_counts)
    proj = M.projection("actual", "_E", "_T")
    return rows.select(
        "seller", "channel", "region", "coordinator", "target", "actual", "revenue",
        proj.alias("projection"),
        M.attainment_pct(proj, "target").alias("attainment_pct"),
        M.avg_ticket("revenue", "actual").alias("avg_ticket"),
        F.col("actual").cast("double").alias("productivity"))


def seller_report(facts: DataFrame, day_counts: DataFrame, params: ReportParams = ReportParams(),
                  *, target: float = M.SIGNUP_SELLER_TARGET, deduplicate: bool = True) -> DataFrame:
    """``seller_rows`` with the below-average flag and the alert band."""
    rows = seller_rows(facts, day_counts, params, target=target, deduplicate=deduplicate)
    return (_flag_below_average(rows).withColumn("alert", M.goal_alert("attainment_pct"))
            .select(*SELLER_REPORT_COLUMNS))


def seller_totals(rows: DataFrame, day_counts: DataFrame,
                  target: float = M.SIGNUP_SELLER_TARGET) -> DataFrame:
    """Totals line of a seller report (exactly one row)."""
    sums = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("actual").alias("_actual"),
        F.sum("projection").alias("_proj"),
        F.sum("revenue").alias("_revenue"))
    t = _with_day_counts(sums, day_counts)
    actual = F.coalesce("_actual", F.lit(0))
    goal = F.col("_n") * F.lit(float(target))
    return t.select(
        M.truncate_to_long(goal).alias("target"),
        actual.cast("long").alias("actual"),
        M.projected_total(actual, "_E", "_T").alias("projection"),
        F.when(F.col("_E") > 0, M.ratio_or_zero(F.coalesce("_proj", F.lit(0.0)), goal) * 100.0)
        .alias("attainment_pct"),
        M.ratio_or_zero(F.coalesce("_revenue", F.lit(0.0)), actual).alias("avg_ticket"),
        M.ratio_or_zero(actual, F.col("_n")).alias("productivity"))


def cancellation_report(facts: DataFrame, limits_sheet: DataFrame, day_counts: DataFrame,
                        params: ReportParams = ReportParams(), *,
                        deduplicate: bool = True) -> DataFrame:
    """Cancelled units per ceiling city, projected, with a band where higher is worse.

    Both sides are aggregated to one row per city before the join.
    """
    limits = (clean_limits(limits_sheet)
              .where(selection_predicate(params, _CANCEL_SELECTIONS))
              .groupBy("city")
              .agg(F.coalesce(F.sum("target"), F.lit(0.0)).alias("cancel_limit")))
    f = report_facts(facts, params, params.cycle_period(), ["city", "volume"],
                     alias_channel=False, deduplicate=deduplicate)
    actual = f.groupBy("city").agg(F.sum("volume").alias("actual"))
    rows = (limits.join(actual, "city", "left")
            .select("city", "cancel_limit", F.coalesce("actual", F.lit(0.0)).alias("actual")))
    rows = _with_day_counts(rows, day_counts)
    proj = M.projection("actual", "_E", "_T")
    pct = proj / M.nz("cancel_limit") * 100.0
    return rows.select(
        "city", "cancel_limit", "actual", proj.alias("projection"), pct.alias("attainment_pct"),
        M.limit_alert(pct).alias("alert"))


def cancellation_totals(rows: DataFrame, day_counts: DataFrame) -> DataFrame:
    """Totals line of the cancellation report (exactly one row)."""
    sums = rows.agg(
        F.sum("cancel_limit").alias("_limit"),
        F.sum("actual").alias("_actual"),
        F.sum("projection").alias("_proj"))
    t = _with_day_counts(sums, day_counts)
    actual = F.coalesce("_actual", F.lit(0.0))
    limit = F.coalesce("_limit", F.lit(0.0))
    return t.select(
        M.truncate_to_long(limit).alias("cancel_limit"),
        M.truncate_to_long(actual).alias("actual"),
        M.projected_total(actual, "_E", "_T").alias("projection"),
        F.when(F.col("_E") > 0, M.ratio_or_zero(F.coalesce("_proj", F.lit(0.0)), limit) * 100.0)
        .alias("attainment_pct"))


def sort_sellers(rows: DataFrame) -> DataFrame:
    """Seller report display order: projection descending, then seller and channel for ties."""
    return rows.orderBy(F.col("projection").desc_nulls_last(), "seller", "channel")


def sort_city_rows(rows: DataFrame) -> DataFrame:
    """City report display order: the target sheet's row order."""
    return rows.orderBy("target_row_id")


def sort_cancellations(rows: DataFrame) -> DataFrame:
    """Cancellation report display order: by city."""
    return rows.orderBy("city")
