"""Why the sign-up reports of one cycle show different totals, from the exported rows to each report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotapace.functions.dates import cycle_end
from quotapace.functions.text import alias_values
from quotapace.operators.ingest import clean_sales
from quotapace.operators.quality import deduplicate_reexports
from quotapace.sources.schemas import KEY_COLUMNS


def signup_totals_reconciliation(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per cycle with every step between the exported rows and the totals of the three sign-up reports.

    ``raw`` are export rows and ``targets`` clean target rows. Rows without a
    readable date share one row with a null cycle. The rows shrink to counts per
    cycle and target key before they meet the targets.
    """
    facts = (clean_sales(raw).withColumn("channel", alias_values("channel"))
             .groupBy("row_id", "cycle_start", "event_ts", *KEY_COLUMNS, "volume_num").agg(F.count("*").alias("copies")))
    first = deduplicate_reexports(raw).select("row_id", F.lit(True).alias("first_delivery"))
    dated = F.col("event_ts").isNotNull()
    # Reports end at midnight of the last day.
    in_time = F.coalesce(F.col("event_ts") <= cycle_end("cycle_start").cast("timestamp_ntz"), F.lit(False))
    by_key = facts.join(first, "row_id", "left").groupBy("cycle_start", *KEY_COLUMNS).agg(
        F.sum("copies").alias("exported"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(~dated).alias("undated"),
        F.count_if(dated & ~in_time).alias("last_day_lost"),
        F.count_if(in_time).alias("seller_report"),
        F.count_if(in_time & F.col("first_delivery").isNull()).alias("reexported"),
        F.coalesce(F.sum(F.when(in_time, F.col("volume_num"))), F.lit(0.0)).alias("daily_report"))
    times = targets.groupBy(*KEY_COLUMNS).agg(F.count("*").alias("times"))
    matched = by_key.join(times, KEY_COLUMNS, "left").withColumn("times", F.coalesce("times", F.lit(0)))
    n = F.col("seller_report")
    steps = {
        **{name: F.col(name) for name in ("exported", "repeated", "undated", "last_day_lost", "seller_report", "reexported")},
        "without_target": F.when(F.col("times") == 0, n).otherwise(0),
        "counted_again": n * F.greatest(F.col("times") - 1, F.lit(0)),
        "city_report": n * F.col("times"),
        "daily_report": F.col("daily_report")}
    return matched.groupBy("cycle_start").agg(*[F.sum(value).alias(name) for name, value in steps.items()])
