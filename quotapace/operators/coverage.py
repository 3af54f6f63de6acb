"""Coverage audits between facts and target sheets.

They show what the city reports silently lose (facts with no target row)
or double count (target keys repeated on the sheet). Facts are aggregated
to one row per key before any join, so the joins see small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotapace.functions.text import alias_values, strip_ws
from quotapace.sources.schemas import KEY_COLUMNS


def fact_keys(clean: DataFrame) -> DataFrame:
    """Rows and revenue per report key (channel EXTERNO read as PAP), any date."""
    return (clean.withColumn("channel", alias_values("channel"))
            .groupBy(*KEY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))


def unmatched_actuals(clean: DataFrame, targets: DataFrame) -> DataFrame:
    """Fact keys that no target row carries."""
    return fact_keys(clean).join(targets.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_anti")


def targets_without_actuals(clean: DataFrame, targets: DataFrame) -> DataFrame:
    """Target rows with no fact of the same key at any date."""
    keys = clean.select(*KEY_COLUMNS).withColumn("channel", alias_values("channel")).distinct()
    return targets.join(keys, KEY_COLUMNS, "left_anti").select("row_id", *KEY_COLUMNS, "target")


def duplicate_target_keys(sheet: DataFrame, targets: DataFrame) -> DataFrame:
    """Keys carried by two or more target rows after cleaning and aliasing.

    ``sheet`` is the raw sheet (for the raw channel spelling) and ``targets``
    its cleaned rows; both are keyed by ``row_id``.
    """
    raw_channel = sheet.select("row_id", F.upper(strip_ws("channel")).alias("_raw_channel"))
    return (targets.join(raw_channel, "row_id")
            .groupBy(*KEY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sort_array(F.collect_list("row_id")).alias("row_ids"),
                 F.sum("target").alias("target_sum"),
                 ((F.count_if(F.col("_raw_channel") == "EXTERNO") > 0) &
                  (F.count_if(F.col("_raw_channel") == "PAP") > 0)).alias("raw_channels"))
            .where(F.col("rows") >= 2))


def cancel_limit_coverage(clean_cancellations: DataFrame, limits: DataFrame) -> DataFrame:
    """Cities with cancellations but no ceiling, a ceiling but no cancellations, or both."""
    lim = limits.groupBy("city").agg(F.coalesce(F.sum("target"), F.lit(0.0)).alias("cancel_limit"))
    vol = clean_cancellations.groupBy("city").agg(
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"))
    both = lim.withColumn("_l", F.lit(True)).join(vol.withColumn("_c", F.lit(True)), "city", "full")
    return both.select(
        "city",
        F.coalesce("_l", F.lit(False)).alias("has_limit"),
        F.coalesce("_c", F.lit(False)).alias("has_cancellations"),
        "cancel_limit",
        F.coalesce("volume", F.lit(0.0)).alias("volume"))


def coordinator_changes(clean: DataFrame) -> DataFrame:
    """(city, cycle) groups whose sign-ups name two or more coordinators.

    Counted in two steps, (city, cycle, coordinator) then (city, cycle), so a
    hot city never gathers its rows in one task; only the few distinct
    coordinators of a group are collected.
    """
    per_coord = (clean.where(F.col("cycle_start").isNotNull() & (F.col("coordinator") != "NAN"))
                 .groupBy("city", "cycle_start", "coordinator")
                 .agg(F.count(F.lit(1)).alias("_n")))
    return (per_coord.groupBy("city", "cycle_start")
            .agg(F.sort_array(F.collect_list("coordinator")).alias("coordinators"),
                 F.sum("_n").cast("long").alias("rows"))
            .where(F.size("coordinators") >= 2))
