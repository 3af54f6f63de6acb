"""Whole report pages: rows in page order, the totals line and the filter choices in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotapace.functions.text import title_case
from quotapace.operators.ranking import running_total
from quotapace.plans import reports as R
from quotapace.plans.formatting import two_places_comma, two_places_point, whole_text

PAGE_COLUMNS = {
    "page": "string", "section": "string", "position": "bigint", "target_row_id": "bigint", "name": "string",
    "channel": "string", "region": "string", "coordinator": "string", "target": "double", "actual": "double",
    "revenue": "double", "sellers": "bigint", "projection": "double", "attainment_pct": "double",
    "avg_ticket": "double", "productivity": "double", "below_avg": "boolean", "alert": "string",
    "dimension": "string", "value": "string"}
#: Report columns that the pages show under a common name.
_RENAMED = {"city": "name", "seller": "name", "cancel_limit": "target"}
TOTALS_LABEL = "Totais:"


def on_page(df: DataFrame, page, section: str) -> DataFrame:
    """``df`` with the columns of a page (a name or a column); those that it lacks are null."""
    df = df.withColumnsRenamed(_RENAMED).withColumns({"page": F.lit(page), "section": F.lit(section)})
    return df.select(*[(F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)
                       for name, kind in PAGE_COLUMNS.items()])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def page_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """The rows of every report with their place on its page.

    City pages keep the order of the target sheet, cancellations go by city,
    and sellers by projection, the highest first, or by what they sold while
    no business day has passed.
    """
    placed = []
    for page, report in reports.items():
        rows = on_page(report, page, "row")
        first = (-F.coalesce("projection", "actual") if "seller" in report.columns
                 else F.coalesce("target_row_id", F.lit(0)).cast("double"))
        placed.append(rows.withColumn("_first", first))
    ranked = running_total(_union(placed), ["page"], [F.col("_first"), F.col("name"), F.col("channel")], F.lit(1))
    return ranked.withColumn("position", F.col("upto")).select(*PAGE_COLUMNS)


def page_totals(rows: DataFrame, day_counts: DataFrame, seller_targets: dict[str, float],
                pages: list[str]) -> DataFrame:
    """One totals line per page, from the rows that the page shows."""
    lines = []
    for page in pages:
        own = rows.where(F.col("page") == page)
        if page in seller_targets:
            line = R.seller_totals(own, day_counts, seller_targets[page])
        elif page.startswith("cancellations"):
            line = R.cancellation_totals(own.withColumnRenamed("target", "cancel_limit"), day_counts)
        else:
            line = R.city_totals(own, day_counts)
        lines.append(on_page(line, page, "total"))
    return _union(lines)


def display_rows(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Display text of page rows, with the totals line after the last row of every page that has rows."""
    city_only = F.col("page").endswith("_by_city")
    cancelled = F.col("page").startswith("cancellations")
    shown = rows.select(
        "page", "position", title_case("name").alias("label"),
        F.when(~cancelled, title_case("channel")).alias("channel_label"),
        whole_text("target").alias("target_text"), whole_text("actual").alias("actual_text"),
        whole_text("projection").alias("projection_text"), two_places_comma("attainment_pct").alias("attainment_text"),
        F.when(~city_only, two_places_comma("avg_ticket")).alias("ticket_text"),
        F.when(~cancelled, two_places_comma("productivity")).alias("productivity_text"))
    last = rows.groupBy("page").agg((F.max("position") + 1).alias("_next"))
    digits = [F.col(name).cast("long").cast("string").alias(f"{name}_text") for name in ("target", "actual", "projection")]
    lines = totals.join(last, "page").select(
        "page", F.col("_next").alias("position"), F.lit(TOTALS_LABEL).alias("label"),
        F.lit(None).cast("string").alias("channel_label"), *digits,
        F.concat(two_places_point("attainment_pct"), F.lit("%")).alias("attainment_text"),
        F.when(~city_only, two_places_point("avg_ticket")).alias("ticket_text"),
        F.when(~cancelled, two_places_point("productivity")).alias("productivity_text"))
    return shown.unionByName(lines)
