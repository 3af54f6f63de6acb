"""Positions and running totals over groups of any size.

A plain window puts a whole group into one task. Here the rows are dealt by
range over all tasks; each task counts its own part, and the sums of the parts
before it, one small row each, are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotapace.session import stored


def running_total(rows: DataFrame, group: list[str], order: list, amount) -> DataFrame:
    """Add ``upto``: the sum of ``amount`` over the group's rows up to and with this one in ``order``.

    ``order`` must tell all rows of a group apart, and ``group`` columns hold no nulls.
    """
    # Stored, since another run could draw the ranges elsewhere.
    dealt = stored(rows.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (dealt.groupBy(*group, "_part").agg(F.sum(amount).alias("_sum"))
             .select(*group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    within = (Window.partitionBy(*group, "_part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (dealt.withColumn("_within", F.sum(amount).over(within)).join(parts, [*group, "_part"])
            .select(*rows.columns, (F.col("_before") + F.col("_within")).cast("long").alias("upto")))


def last_known(rows: DataFrame, group: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Fill each of ``values`` with the latest one that is not null, up to and with this row in ``order``.

    Each task looks through its own part of a group; what the parts before it
    last knew is added. ``group`` and ``order`` hold no nulls and tell all rows apart.
    """
    dealt = stored(rows.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    latest = {v: F.max(F.when(F.col(v).isNotNull(), F.struct(*order, F.col(v).alias("_value")))).alias(v) for v in values}
    parts = (dealt.groupBy(*group, "_part").agg(*latest.values())
             .select(*group, "_part", *[F.max(v).over(before)["_value"].alias(f"_{v}") for v in values]))
    within = (Window.partitionBy(*group, "_part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = dealt.withColumns({v: F.last(v, ignorenulls=True).over(within) for v in values}).join(parts, [*group, "_part"])
    return filled.withColumns({v: F.coalesce(v, f"_{v}") for v in values}).select(*rows.columns)
