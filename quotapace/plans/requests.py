"""City reports for a whole table of requests, each with its own date, period and selections.

The facts are read once. Per target key and moment they shrink to counts, and
each seller's earlier sale is kept beside a moment, so that a seller counts
once in whatever period is asked for: where the earlier sale lies before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotapace.functions.dates import window_end, window_start
from quotapace.functions.metrics import goal_alert
from quotapace.functions.text import alias_values, strip_ws
from quotapace.operators.calendars import day_counts_by_date
from quotapace.operators.ingest import distinct_rows
from quotapace.plans.reports import CITY_REPORT_COLUMNS, MEAN_COMPARE_PLACES, with_city_metrics
from quotapace.sources.schemas import KEY_COLUMNS

SELECTIONS = {"regions": "region", "coordinators": "coordinator", "channels": "channel"}


def _moment(day) -> Column:
    """Midnight of a day as a whole number; the rest of the day is the next number."""
    return 2 * F.unix_date(day)


def chosen(items: str) -> Column:
    """The distinct cleaned items of a selection, or one null where nothing is selected."""
    clean = F.array_distinct(F.filter(F.transform(items, lambda i: F.upper(strip_ws(i))), lambda i: i != ""))
    return F.when(F.size(clean) > 0, clean).otherwise(F.array(F.lit(None).cast("string")))


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Requests with their period; a bound left blank takes its default for the reference date."""
    return requests.select(
        "request_id", "as_of", F.coalesce("start_date", window_start("as_of")).alias("start"),
        F.coalesce("end_date", window_end("as_of")).alias("end"), *SELECTIONS)


def _period_actuals(facts: DataFrame, periods: DataFrame, count_volume: bool) -> DataFrame:
    """Actual, revenue and sellers of every key in every one of ``periods`` (start, end)."""
    midnight = F.col("event_ts") == F.to_date("event_ts").cast("timestamp_ntz")
    moment = _moment(F.to_date("event_ts")) + F.when(midnight, 0).otherwise(1)
    counted = F.col("volume").isNotNull() if count_volume else F.lit(True)
    sales = (facts.where(F.col("event_ts").isNotNull()).withColumn("channel", alias_values("channel"))
             .select("row_id", *KEY_COLUMNS, "seller", "revenue", moment.alias("moment"), counted.alias("counted")))
    # Copies of a row share seller and moment, so one shuffle serves to drop them and to count.
    by_seller = (distinct_rows(sales.repartition(*KEY_COLUMNS, "seller", "moment")).groupBy(*KEY_COLUMNS, "seller", "moment")
                 .agg(F.count_if("counted").alias("actual"), F.sum("revenue").alias("revenue")))
    earlier = F.lag("moment").over(Window.partitionBy(*KEY_COLUMNS, "seller").orderBy("moment"))
    moments = (by_seller.withColumn("earlier", F.coalesce(earlier, F.lit(-(1 << 30))))
               .groupBy(*KEY_COLUMNS, "moment", "earlier")
               .agg(F.sum("actual").alias("actual"), F.sum("revenue").alias("revenue"), F.count("seller").alias("sellers")))
    asked = (periods.where("start <= end").distinct()
             .select("start", "end", F.explode(F.sequence(_moment("start"), _moment("end"))).alias("moment")))
    fresh = F.when(F.col("earlier") < _moment("start"), F.col("sellers"))
    return (moments.join(asked, "moment").groupBy("start", "end", *KEY_COLUMNS)
            .agg(F.sum("actual").alias("actual"), F.sum("revenue").alias("revenue"), F.sum(fresh).alias("sellers")))


def _selected_targets(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Each request's target rows, by an equi-join.

    A target row stands under its own value and under null in each dimension;
    a request asks for its items, or for null where it selects nothing.
    """
    wanted, offered = requests, targets.select(F.col("row_id").alias("target_row_id"), *KEY_COLUMNS, "target")
    for items, column in SELECTIONS.items():
        wanted = wanted.withColumn(f"_{column}", F.explode(chosen(items))).drop(items)
        offered = offered.withColumn(f"_{column}_", F.explode(F.array(F.col(column), F.lit(None).cast("string"))))
    same = [F.col(f"_{column}").eqNullSafe(F.col(f"_{column}_")) for column in SELECTIONS.values()]
    return wanted.join(offered, same).select("request_id", "as_of", "start", "end", "target_row_id", *KEY_COLUMNS, "target")


def city_reports(requests: DataFrame, facts: DataFrame, targets: DataFrame, calendars: DataFrame,
                 count_volume: bool = False) -> DataFrame:
    """The city report of every request (``resolve_requests``), as ``reports.city_report`` gives it alone.

    ``facts`` are clean rows; copies of a row count once.
    """
    actuals = _period_actuals(facts, requests.select("start", "end"), count_volume)
    days = day_counts_by_date(calendars, requests).select(
        "as_of", F.col("elapsed_days").alias("_E"), F.col("total_days").alias("_T"))
    rows = with_city_metrics(_selected_targets(requests, targets).join(days, "as_of")
                             .join(actuals, ["start", "end", *KEY_COLUMNS], "left"))
    means = rows.groupBy("request_id").agg(F.avg("productivity").alias("_mean"))
    below = F.round("productivity", MEAN_COMPARE_PLACES) < F.round("_mean", MEAN_COMPARE_PLACES)
    return (rows.join(means, "request_id").withColumns({"below_avg": below, "alert": goal_alert("attainment_pct")})
            .select("request_id", *CITY_REPORT_COLUMNS))
