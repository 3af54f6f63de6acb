"""Cleaning of the raw sales and cancellation exports.

``clean_sales`` / ``clean_cancellations`` are pure projections (no shuffle),
so a report can filter by period before ``distinct_rows`` shuffles on
``row_id``. ``ingest_facts`` is the batch job that writes the clean table
partitioned by ``cycle_start`` and a quarantine of rows with no usable date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotapace.functions.dates import cycle_start, date_shape_ok, parse_event_ts
from quotapace.functions.numbers import nan_to_null, numeric_text
from quotapace.functions.text import clean_key, clean_key_lower, strip_ws
from quotapace.sources.schemas import CLEAN_CANCELLATION_COLUMNS, CLEAN_SALES_COLUMNS

#: Raw event date text kept in the stored clean table only for undated rows,
#: so the quarantine can be written from the null partition without a second scan.
UNPARSED_COLUMN = "unparsed_event_date"
#: Keys in small letters, kept only for rows where they don't follow from the
#: upper-cased ones ('Straße' becomes 'STRASSE', then 'strasse').
LOWER_KEYS = "lower_keys"
DAILY_KEYS = ["channel", "region", "coordinator"]


def clean_sales(raw: DataFrame, keep_typed: bool = False) -> DataFrame:
    """Clean sign-up or activation export rows (one output row per input row).

    Keys are trimmed of Unicode white space and upper-cased (missing as
    'NAN'); the event date is parsed row by row; ``cycle_start`` is the 25th
    on or before the event date; revenue NaN becomes null; ``volume_num`` is
    the numeric value of the volume text. The channel is not aliased here.
    ``keep_typed`` adds what the clean columns lose of the typed text:
    ``UNPARSED_COLUMN`` and ``LOWER_KEYS``.
    """
    event_ts = parse_event_ts("event_date")
    cols = [
        F.col("row_id"), F.col("source_file"), F.col("loaded_at"),
        event_ts.alias("event_ts"),
        cycle_start(event_ts).alias("cycle_start"),
        clean_key("city").alias("city"),
        clean_key("channel").alias("channel"),
        clean_key("region").alias("region"),
        clean_key("coordinator").alias("coordinator"),
        F.col("seller"),
        nan_to_null("revenue").alias("revenue"),
        F.col("volume"),
        numeric_text("volume").alias("volume_num"),
    ]
    if keep_typed:
        lower = F.struct(*[clean_key_lower(k).alias(k) for k in DAILY_KEYS])
        derived = F.struct(*[clean_key_lower(clean_key(k)).alias(k) for k in DAILY_KEYS])
        cols += [F.when(event_ts.isNull(), F.col("event_date")).alias(UNPARSED_COLUMN),
                 F.when(lower != derived, lower).alias(LOWER_KEYS)]
    return raw.select(*cols)


def clean_cancellations(raw: DataFrame, keep_typed: bool = False) -> DataFrame:
    """Clean cancellation export rows: keys, event date, cycle and NaN volume."""
    event_ts = parse_event_ts("event_date")
    cols = [
        F.col("row_id"), F.col("source_file"), F.col("loaded_at"),
        event_ts.alias("event_ts"),
        cycle_start(event_ts).alias("cycle_start"),
        clean_key("city").alias("city"),
        clean_key("region").alias("region"),
        clean_key("coordinator").alias("coordinator"),
        nan_to_null("volume").alias("volume"),
    ]
    if keep_typed:
        cols.append(F.when(event_ts.isNull(), F.col("event_date")).alias(UNPARSED_COLUMN))
    return raw.select(*cols)


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``row_id``, keeping ``columns`` (default: all).

    Rows equal in ``row_id`` are copies of one export row, so a plain
    ``distinct`` over the kept columns (which include ``row_id``) removes
    the copies. Unlike ``dropDuplicates(["row_id"])``, which needs a
    sort-based aggregate to carry the other text columns along, it runs as
    a hash aggregate with map-side combining, and projecting first keeps
    the shuffle to the columns a job reads.
    """
    if columns is not None:
        keep = ["row_id"] + [c for c in columns if c != "row_id"]
        df = df.select(*keep)
    return df.distinct()


def quarantine_reason(event_date) -> F.Column:
    """Why a fact row has no event time: 'missing', 'impossible' or 'unreadable'."""
    c = F.col(event_date) if isinstance(event_date, str) else event_date
    blank = c.isNull() | (strip_ws(c) == "")
    return (F.when(blank, F.lit("missing"))
            .when(date_shape_ok(c), F.lit("impossible"))
            .otherwise(F.lit("unreadable")))


def undated_rows(raw: DataFrame, source: str) -> DataFrame:
    """Distinct raw rows whose event date cannot be parsed, with the reason."""
    return (raw.where(parse_event_ts("event_date").isNull())
            .select(F.lit(source).alias("source"), "row_id", "source_file", "event_date")
            .distinct()
            .withColumn("reason", quarantine_reason("event_date")))


def ingest_facts(raw: DataFrame, kind: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean fact table and its quarantine; return the stored clean table.

    The clean table is partitioned by ``cycle_start`` so period filters prune
    whole cycles. Writing replaces the previous content of both tables, so a
    rerun, or a restart after a failed run, never leaves a row twice.
    """
    spark = raw.sparkSession
    cleaner = clean_cancellations if kind == "cancellations" else clean_sales
    columns = CLEAN_CANCELLATION_COLUMNS if kind == "cancellations" else CLEAN_SALES_COLUMNS
    # Rows of a cycle meet before the write, so a task leaves few files; large cycles are split.
    clean = distinct_rows(cleaner(raw, keep_typed=True)).hint("rebalance", "cycle_start")
    (clean.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("cycle_start").parquet(clean_path))
    stored = spark.read.parquet(clean_path)
    (stored.where(F.col("cycle_start").isNull())
     .select(F.lit(kind).alias("source"), "row_id", "source_file",
             F.col(UNPARSED_COLUMN).alias("event_date"))
     .withColumn("reason", quarantine_reason("event_date"))
     .write.mode("overwrite").parquet(quarantine_path))
    return stored.select(*columns)


def read_clean_table(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A stored clean table with its published columns."""
    columns = CLEAN_CANCELLATION_COLUMNS if kind == "cancellations" else CLEAN_SALES_COLUMNS
    return spark.read.parquet(path).select(*columns)
