"""Differences between two complete deliveries of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _digests(delivery: DataFrame, part: str) -> DataFrame:
    """Rows and a sum of row hashes for each part; equal parts have equal digests, in whatever order their rows come."""
    row_hash = F.xxhash64(*sorted(delivery.columns)).cast("decimal(38,0)")
    return delivery.groupBy(part).agg(F.count("*").alias("rows"), F.sum(row_hash).alias("digest"))


def compare_deliveries(old: DataFrame, new: DataFrame, key: str = "row_id", part: str = "source_file") -> DataFrame:
    """(key, part, change, changed_columns) for every row that was added, removed or changed.

    Both deliveries have the same columns and one row per ``key``. Values are
    compared as typed; null equals null and NaN equals NaN. Each ``part`` is
    summed up first, and only rows of parts that differ are shuffled and compared.
    The names of equal parts go to all tasks, so there should be far fewer parts than rows.
    """
    before, after = (_digests(table, part) for table in (old, new))
    same = before.join(after, [part, "rows", "digest"]).select(part)
    columns = [c for c in old.columns if c != key]

    def differing(table: DataFrame, side: str) -> DataFrame:
        return table.join(F.broadcast(same), part, "left_anti").select(key, F.struct(*columns).alias(side))

    both = differing(old, "old").join(differing(new, "new"), key, "full")
    unlike = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns)]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    names = F.when(change == "changed", unlike).otherwise(F.array().cast("array<string>"))
    return (both.select(key, F.coalesce(F.col(f"new.{part}"), F.col(f"old.{part}")).alias(part), change.alias("change"),
                        names.alias("changed_columns"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))
