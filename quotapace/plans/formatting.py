"""Display text for reports, and the JSON export.

Two rounding rules exist, as the project shows them:

* report rows: half up on the value's shortest decimal spelling, with a
  decimal comma (Spark's ``round`` works on that spelling: 2.675 -> 2.68);
* totals line: half to even on the exact binary value with a decimal point
  (``format_number``: 0.125 -> 0.12, 2.675 -> 2.67), '%' after attainment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotapace.functions.text import title_case
from quotapace.plans.reports import CITY_REPORT_COLUMNS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_text(c) -> Column:
    """Half-up rounding to a whole number, as digits."""
    return F.round(_col(c).cast("double"), 0).cast("decimal(38,0)").cast("string")


def two_places_comma(c) -> Column:
    """Half-up rounding to two places with a decimal comma and no thousands separator."""
    text = F.round(_col(c).cast("double"), 2).cast("decimal(38,2)").cast("string")
    return F.translate(text, ".", ",")


def two_places_point(c) -> Column:
    """Half-even rounding of the exact binary value to two places, decimal point, no grouping."""
    return F.regexp_replace(F.format_number(_col(c).cast("double"), 2), ",", "")


def format_city_rows(rows: DataFrame) -> DataFrame:
    """Display text of a city report's rows."""
    return rows.select(
        "target_row_id",
        title_case("city").alias("city_label"),
        whole_text("target").alias("target_text"),
        whole_text("actual").alias("actual_text"),
        whole_text("projection").alias("projection_text"),
        two_places_comma("attainment_pct").alias("attainment_text"),
        two_places_comma("avg_ticket").alias("ticket_text"),
        two_places_comma("productivity").alias("productivity_text"))


def format_totals(totals: DataFrame) -> DataFrame:
    """Display strings of a city report's totals line."""
    return totals.select(
        F.col("target").cast("string").alias("target_text"),
        F.col("actual").cast("string").alias("actual_text"),
        F.col("projection").cast("string").alias("projection_text"),
        F.concat(two_places_point("attainment_pct"), F.lit("%")).alias("attainment_text"),
        two_places_point("avg_ticket").alias("ticket_text"),
        two_places_point("productivity").alias("productivity_text"))


RECORD_COLUMNS = [c for c in CITY_REPORT_COLUMNS if c != "target_row_id"]
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def export_json_records(rows: DataFrame, path: str) -> DataFrame:
    """Write report rows as JSON lines (nulls kept) and return what was written.

    The returned frame is read back from the folder, so it shows exactly
    what downstream tools receive: the row key and the record text.
    """
    schema = rows.schema
    rows.write.mode("overwrite").options(**_JSON_OPTIONS).json(path)
    stored = rows.sparkSession.read.schema(schema).json(path)
    return stored.select("target_row_id",
                         F.to_json(F.struct(*RECORD_COLUMNS), _JSON_OPTIONS).alias("record"))
