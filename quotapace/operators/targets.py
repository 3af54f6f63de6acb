"""Cleaning of the target and ceiling sheets.

Sheets hold the goals of the current cycle; they are small next to the facts
but grow with the number of cities, so nothing here is broadcast blindly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotapace.functions.text import clean_channel, clean_key

TARGET_KINDS = {"signup": "signup_targets", "activation": "activation_targets"}


def clean_targets(sheet: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per sheet row: cleaned keys, EXTERNO read as PAP, null target as 0."""
    cols = [] if kind is None else [F.lit(kind).alias("kind")]
    return sheet.select(
        *cols,
        F.col("row_id"),
        clean_key("city").alias("city"),
        clean_channel("channel").alias("channel"),
        clean_key("region").alias("region"),
        clean_key("coordinator").alias("coordinator"),
        F.coalesce(F.col("target"), F.lit(0.0)).alias("target"),
    )


def load_targets(signup_sheet: DataFrame, activation_sheet: DataFrame) -> DataFrame:
    """Both target sheets as one clean table keyed by (kind, row_id)."""
    return clean_targets(signup_sheet, "signup").unionByName(
        clean_targets(activation_sheet, "activation"))


def clean_limits(sheet: DataFrame) -> DataFrame:
    """Ceiling sheet rows with cleaned keys (targets kept as typed)."""
    return sheet.select(
        F.col("row_id"),
        clean_key("city").alias("city"),
        clean_key("region").alias("region"),
        clean_key("coordinator").alias("coordinator"),
        F.col("target"),
    )


def limits_by_city(limits: DataFrame) -> DataFrame:
    """Sum of the ceiling rows per cleaned city (null targets count 0) and the row count."""
    return limits.groupBy("city").agg(
        F.coalesce(F.sum("target"), F.lit(0.0)).alias("cancel_limit"),
        F.count(F.lit(1)).alias("rows"),
    )
