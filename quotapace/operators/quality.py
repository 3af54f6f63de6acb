"""Data-quality audits of the raw exports.

All audits are aggregations with map-side partial aggregation; repeated
rows are first collapsed per ``row_id`` (copies are identical), so a file
loaded twice never inflates a count.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quotapace.functions.dates import parse_event_ts
from quotapace.functions.numbers import numeric_text
from quotapace.functions.text import clean_key, strip_ws
from quotapace.operators.ingest import undated_rows
from quotapace.sources.schemas import CANCELLATION_CONTENT_COLUMNS, SALES_CONTENT_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def content_columns(df: DataFrame) -> list[str]:
    cols = SALES_CONTENT_COLUMNS if "seller" in df.columns else CANCELLATION_CONTENT_COLUMNS
    return [c for c in cols if c in df.columns]


def quarantined_rows(raws: dict[str, DataFrame]) -> DataFrame:
    """Distinct (source, row_id) whose event date cannot be placed in time, with the reason."""
    return _union([undated_rows(raw, source) for source, raw in raws.items()])


def reexport_groups(raw: DataFrame) -> DataFrame:
    """Distinct rows grouped by their raw content (everything but row id, file and load time).

    Grouping treats nulls as equal and NaN as equal to NaN. Each group keeps
    its first delivery (earliest ``loaded_at``, then smallest ``row_id``).
    """
    content = content_columns(raw)
    others = [c for c in raw.columns if c not in content]
    # Equal texts meet in one shuffle, which serves to drop the copies and to group. Numbers stay out of its key, because
    # grouping reads 0.0 and -0.0, or two forms of NaN, as one value.
    distinct = raw.repartition(*[c for c in content if dict(raw.dtypes)[c] == "string"]).distinct()
    return distinct.groupBy(*content).agg(
        F.min_by(F.struct(*others), F.struct("loaded_at", "row_id")).alias("_first"),
        F.count(F.lit(1)).alias("copies"))


def deduplicate_reexports(raw: DataFrame) -> DataFrame:
    """Keep the first delivery of each sale that later exports repeated under a new row id."""
    groups = reexport_groups(raw)
    return groups.select("_first.*", *content_columns(raw), "copies").select(
        *raw.columns, "copies")


def duplicate_counts(raws: dict[str, DataFrame]) -> DataFrame:
    """Per source: raw rows, distinct row ids, exact repeats and re-exported copies."""
    frames = []
    for source, raw in raws.items():
        per_id = raw.groupBy("row_id").agg(F.count(F.lit(1)).alias("_n"))
        ids = per_id.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                         F.count(F.lit(1)).alias("distinct_rows"))
        groups = reexport_groups(raw).agg(F.count(F.lit(1)).alias("_groups"))
        frames.append(ids.crossJoin(groups).select(
            F.lit(source).alias("source"),
            F.col("rows").cast("long").alias("rows"),
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
            (F.col("distinct_rows") - F.col("_groups")).cast("long").alias("reexports")))
    return _union(frames)


def file_quality(raws: dict[str, DataFrame]) -> DataFrame:
    """Per (source, source_file): repeats, undated, unparsed, keyless and bad-volume rows."""
    frames = []
    for source, raw in raws.items():
        keys = ["city", "channel", "region", "coordinator"] if "channel" in raw.columns \
            else ["city", "region", "coordinator"]
        blank = F.col("event_date").isNull() | (strip_ws("event_date") == "")
        unparsed = ~blank & parse_event_ts("event_date").isNull()
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        if "seller" in raw.columns:
            bad_volume = F.col("volume").isNotNull() & numeric_text("volume").isNull()
        else:
            bad_volume = F.col("volume").isNotNull() & F.isnan("volume")
        per_row = (raw.groupBy("source_file", "row_id")
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.max(blank.cast("int")).alias("_missing"),
                        F.max(unparsed.cast("int")).alias("_unparsed"),
                        F.max(null_key.cast("int")).alias("_null_key"),
                        F.max(bad_volume.cast("int")).alias("_bad_volume")))
        frames.append(per_row.groupBy("source_file").agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum("_missing").cast("long").alias("missing_dates"),
            F.sum("_unparsed").cast("long").alias("unparsed_dates"),
            F.sum("_null_key").cast("long").alias("null_keys"),
            F.sum("_bad_volume").cast("long").alias("bad_volume"))
            .select(F.lit(source).alias("source"), "*"))
    return _union(frames)


def key_spellings(raw: DataFrame, dims=("city", "channel", "region", "coordinator")) -> DataFrame:
    """Every raw spelling behind each cleaned key, with row counts and spelling counts."""
    distinct = raw.select("row_id", *dims).distinct().select(*dims)
    long = distinct.unpivot([], list(dims), "dimension", "raw_value")
    counts = (long.groupBy("dimension", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("clean_value", clean_key("raw_value")))
    spellings = counts.groupBy("dimension", "clean_value").agg(
        F.count(F.lit(1)).alias("spellings"))
    return (counts.join(spellings, ["dimension", "clean_value"])
            .select("dimension", "raw_value", "clean_value", "rows", "spellings"))


def late_rows(cleans: dict[str, DataFrame]) -> DataFrame:
    """Per (source, cycle): rows, rows loaded after the cycle closed, and the worst delay in days."""
    frames = []
    for source, clean in cleans.items():
        c = clean.where(F.col("cycle_start").isNotNull())
        end = F.date_sub(F.add_months("cycle_start", 1), 1)
        frames.append(c.groupBy("cycle_start").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.to_date("loaded_at") > end).alias("late_rows"),
            F.max(F.datediff(F.to_date("loaded_at"), F.to_date("event_ts"))).cast("long")
            .alias("max_delay_days"))
            .select(F.lit(source).alias("source"), "cycle_start",
                    F.date_sub(F.add_months("cycle_start", 1), 1).alias("cycle_end"),
                    "rows", "late_rows", "max_delay_days"))
    return _union(frames)


def _nfc_fold_udf():
    def nfc_fold(values: pd.Series) -> pd.Series:
        """Unicode NFC form with no-break spaces as spaces (one Arrow batch at a time)."""
        return values.map(lambda v: None if v is None
                          else unicodedata.normalize("NFC", v).replace("\u00a0", " "))

    return F.pandas_udf(nfc_fold, StringType())


def split_keys(raw: DataFrame, dims=("city", "coordinator", "seller")) -> DataFrame:
    """Cleaned keys that still differ only by Unicode composition or inner no-break spaces.

    Spark has no Unicode normalisation function, so the fold runs in a
    vectorised pandas UDF, but only over the distinct cleaned values after
    the rows have been aggregated.
    """
    fold = _nfc_fold_udf()
    distinct = raw.select("row_id", *dims).distinct().select(*[clean_key(d).alias(d) for d in dims])
    values = (distinct.unpivot([], list(dims), "dimension", "clean_value")
              .groupBy("dimension", "clean_value").agg(F.count(F.lit(1)).alias("rows")))
    return (values.withColumn("folded", fold("clean_value"))
            .groupBy("dimension", "folded")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").cast("long").alias("rows"))
            .where(F.col("variants") >= 2))
