"""From sign-up to activation: which sale of a seller became which activation, and how long it took.

The exports share no customer id, so sales are paired within a seller's city
and channel, the oldest first. A queue served that way is known from how many
sales stand before its head. So the pairing is worked out on days, of which a
seller has few, and never on single sales: a seller with a third of all rows
costs no task more than its days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotapace.functions.text import alias_values, clean_key
from quotapace.operators.ingest import distinct_rows

#: A sign-up can be activated on its own date and on this many days after it.
ACTIVATION_DAYS = 30
DEFAULT_AS_OF = dt.date(2026, 1, 24)
SALE_KEY = ["city", "channel", "seller"]


def _numbered(facts: DataFrame) -> DataFrame:
    """Dated sales of named sellers with ``nth``: their number among the seller's sales of that day."""
    # Copies of a row lie on one day of one seller, so one shuffle serves to drop them, to number the rest and to join.
    sales = distinct_rows(
        facts.where("event_ts IS NOT NULL")
        .select("row_id", "city", alias_values("channel").alias("channel"), clean_key("seller").alias("seller"),
                F.to_date("event_ts").alias("day")).where("seller <> 'NAN'")
        .repartition(*SALE_KEY, "day"))
    return sales.withColumn("nth", F.row_number().over(Window.partitionBy(*SALE_KEY, "day").orderBy("row_id")))


def _serve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each seller's activation days, in order: how many sign-ups are used up or lost before the first one taken.

    A day has ``expired`` sign-ups too old for it, ``known`` ones up to its date, and ``activated`` takers.
    """
    for batch in batches:
        heads = []
        for days in batch.column("days").to_pylist():
            head, own = 0, []
            for day in days:
                first = max(head, day["expired"])
                own.append(first)
                head = min(day["known"], first + day["activated"])
            heads.append(own)
        yield pa.record_batch([*(batch.column(name) for name in batch.schema.names),
                               pa.array(heads, pa.list_(pa.int64()))], [*batch.schema.names, "heads"])


def signup_to_activation(signups: DataFrame, activations: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per sign-up with the activation that it led to, if any, and whether it is activated, open or lost.

    Activations, by date and then ``row_id``, each take the first sign-up in the
    same order that is still free and at most ``ACTIVATION_DAYS`` older.
    """
    sold, activated = _numbered(signups), _numbered(activations)
    days = (sold.select(*SALE_KEY, "day", F.lit(1).alias("sold"), F.lit(0).alias("activated"))
            .unionByName(activated.select(*SALE_KEY, "day", F.lit(0).alias("sold"), F.lit(1).alias("activated")))
            .groupBy(*SALE_KEY, "day").agg(F.sum("sold").alias("sold"), F.sum("activated").alias("activated")))
    by_day = Window.partitionBy(*SALE_KEY).orderBy(F.unix_date("day"))
    known = F.sum("sold").over(by_day.rangeBetween(Window.unboundedPreceding, 0))
    expired = F.coalesce(F.sum("sold").over(by_day.rangeBetween(Window.unboundedPreceding, -ACTIVATION_DAYS - 1)), F.lit(0))
    days = days.withColumns({"known": known, "expired": expired})
    queues = (days.where("activated > 0").groupBy(*SALE_KEY)
              .agg(F.sort_array(F.collect_list(F.struct("day", "expired", "known", "activated"))).alias("days")))
    heads = (queues.mapInArrow(_serve, queues.schema.simpleString()[len("struct<"):-1] + ",heads:array<bigint>")
             .select(*SALE_KEY, F.inline(F.arrays_zip("days", "heads")))
             .select(*SALE_KEY, "days.day", "days.known", F.col("heads").alias("head")))
    # Sign-up and activation meet at the sign-up's place in the seller's whole queue.
    takers = (activated.join(heads, [*SALE_KEY, "day"]).withColumn("place", F.col("head") + F.col("nth"))
              .where("place <= known")
              .select(*SALE_KEY, "place", F.col("row_id").alias("activation_row_id"), F.col("day").alias("activation_date")))
    waiting = (sold.join(days.select(*SALE_KEY, "day", (F.col("known") - F.col("sold")).alias("earlier")), [*SALE_KEY, "day"])
               .withColumn("place", F.col("earlier") + F.col("nth")))
    lost = F.date_diff(F.lit(as_of), "signup_date") > ACTIVATION_DAYS
    return (waiting.withColumnRenamed("day", "signup_date").join(takers, [*SALE_KEY, "place"], "left")
            .select("row_id", *SALE_KEY, "signup_date", "activation_row_id", "activation_date",
                    F.date_diff("activation_date", "signup_date").cast("long").alias("wait_days"),
                    F.when(F.col("activation_row_id").isNotNull(), "activated").when(lost, "lost").otherwise("open").alias("status")))
