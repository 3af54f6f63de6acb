"""Alerts for cities that stopped selling, kept current while export files land.

What matters of the sales is kept small: per city and day, the latest sale that
became known on that day. Each micro-batch adds its own such rows and works out
the alerts again from the first day that it can change. Time moves with the
files, so a city is found silent although no row of its own arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotapace.functions.text import MISSING_TEXT
from quotapace.operators.ingest import clean_sales
from quotapace.session import checkpoint_root
from quotapace.sources.schemas import SALES_EXPORT, schema
from quotapace.streaming.exports import BATCH_BYTES, export_stream, run_available

#: Business days without a sale after which a city is silent.
SILENT_DAYS = 5

SEEN = schema("city STRING, seen DATE, sold DATE, first_load DATE, last_load DATE, batch BIGINT")
ALERTS = schema("city STRING, last_sale DATE, alert_date DATE")


def business_days_later(day, count: int):
    """The date ``count`` business days after ``day``, where all days but Sundays are business days."""
    # Monday is 0 and Saturday 5; a Sunday counts on from the Saturday before.
    sunday = (F.dayofweek(day) == 1).cast("int")
    place = F.when(sunday == 1, 5).otherwise(F.dayofweek(day) - 2)
    return F.date_add(day, F.lit(count) - sunday + F.floor((place + count) / 6).cast("int"))


def sales_seen(rows: DataFrame) -> DataFrame:
    """Per city and day, the latest sale that became known then: when its file came, or on its own date if later.

    Rows without a date or a city sell nothing, but their loads move time on; they have no city here.
    """
    sells = F.col("event_ts").isNotNull() & (F.col("city") != MISSING_TEXT.upper())
    loaded, sold = F.to_date("loaded_at"), F.when(sells, F.to_date("event_ts"))
    return (clean_sales(rows).groupBy(F.when(sells, F.col("city")).alias("city"), F.greatest(loaded, sold).alias("seen"))
            .agg(F.max(sold).alias("sold"), F.min(loaded).alias("first_load"), F.max(loaded).alias("last_load")))


def silent_runs(seen: DataFrame) -> DataFrame:
    """(city, last_sale, alert_date): the first day of every unbroken run of silent days, up to the last load."""
    end = F.broadcast(seen.agg(F.max("last_load").alias("end")))
    own = Window.partitionBy("city").orderBy("seen")
    known = (seen.where("city IS NOT NULL").groupBy("city", "seen").agg(F.max("sold").alias("sold"))
             .withColumn("last_sale", F.max("sold").over(own)).join(end, F.col("seen") <= F.col("end"))
             .withColumn("until", F.coalesce(F.date_sub(F.lead("seen").over(own), 1), "end")))
    silent = known.withColumn("alert_date", F.greatest("seen", business_days_later(F.col("last_sale"), SILENT_DAYS)))
    before = F.coalesce(F.lag(F.col("alert_date") <= F.col("until")).over(own), F.lit(False))
    # A newer sale that is just as long ago doesn't end the silence.
    return (silent.withColumn("goes_on", before & (F.col("alert_date") == F.col("seen")))
            .where((F.col("alert_date") <= F.col("until")) & ~F.col("goes_on")).select("city", "last_sale", "alert_date"))


def silent_city_stream(spark: SparkSession, landing_dir: str, seen_path: str, alerts_path: str, checkpoint: str,
                       batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Alert once when a city has sold nothing for ``SILENT_DAYS`` business days; return all alerts.

    Files are expected in load order. A micro-batch rewrites only the alerts of
    the days since the last load before it, so a replay after a stop writes the
    same again, and an alert stays unless a further file of its own day brings a sale.
    """
    checkpoint_root(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        (sales_seen(batch).withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(seen_path))
        seen = spark.read.schema(SEEN).parquet(seen_path).where(F.col("batch") <= batch_id)
        first, last, before = seen.agg(
            F.min(F.when(F.col("batch") == batch_id, F.col("first_load"))), F.max("last_load"),
            F.max(F.when(F.col("batch") < batch_id, F.date_add("last_load", 1)))).first()
        if first is None:
            return
        since = min(first, before or first)
        # One row without a city for each of these days, so that a day whose alerts are gone is rewritten too.
        days = spark.range(1).select(F.explode(F.sequence(F.lit(since), F.lit(last))).alias("alert_date"))
        (silent_runs(seen).where(F.col("alert_date") >= F.lit(since)).unionByName(days, allowMissingColumns=True)
         .hint("rebalance", "alert_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("alert_date").parquet(alerts_path))

    run_available(export_stream(spark, landing_dir, SALES_EXPORT, batch_bytes), apply, checkpoint)
    return spark.read.schema(ALERTS).parquet(alerts_path).where("city IS NOT NULL").select("city", "alert_date", "last_sale")
