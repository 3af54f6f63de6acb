"""Cheap estimates over the full history, and audit sampling.

* distinct sellers: HyperLogLog++ (``approx_count_distinct``), mergeable
  partial sketches, so the cost is one pass and a few KB per group;
* revenue quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna
  summaries) with a rank error far below the one asked for;
* heavy-hitter cities: the per-city counts are exact (map-side combined,
  one row per city and task), so the reported counts have no error at all;
* audit samples: a seeded hash ranks rows; a per-file histogram of the
  hash finds the cut, so only one bucket per file needs ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotapace.functions.text import alias_values

#: Relative standard deviation of the HyperLogLog++ sketch (2^14 registers).
DISTINCT_RSD = 0.01
#: Accuracy of ``percentile_approx``: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
#: Share of all rows above which a city is a heavy hitter.
HEAVY_HITTER_SHARE = 0.01
#: Buckets of the sampling hash per file.
SAMPLE_BUCKETS = 4096


def approx_distinct_sellers(signups: DataFrame) -> DataFrame:
    f = signups.where(F.col("cycle_start").isNotNull())
    return (f.groupBy("city", "cycle_start")
            .agg(F.approx_count_distinct("seller", DISTINCT_RSD).cast("long").alias("sellers_est"),
                 F.count(F.lit(1)).alias("rows")))


def approx_revenue_quantiles(signups: DataFrame) -> DataFrame:
    f = (signups.where(F.col("cycle_start").isNotNull() & F.col("revenue").isNotNull())
         .withColumn("channel", alias_values("channel")))
    return (f.groupBy("channel", "cycle_start")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("revenue", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
            .select("channel", "cycle_start", "n", F.col("_q")[0].alias("p50_est"),
                    F.col("_q")[1].alias("p90_est")))


def heavy_hitter_cities(signups: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Cities holding at least ``share`` of all rows, with their row counts.

    The total is summed from the per-city counts, so the scan and its shuffle
    run once (the second use reuses the exchange).
    """
    counts = signups.groupBy("city").agg(F.count(F.lit(1)).alias("rows_est"))
    total = counts.agg(F.sum("rows_est").alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("rows_est") >= F.col("_n") * F.lit(share))
            .select("city", "rows_est"))


def _uniform(seed: int):
    """A uniform value in [0, 1) from a seeded 64-bit hash of the row id."""
    h = F.xxhash64(F.lit(seed), F.col("row_id"))
    return (F.pmod(h, F.lit(1 << 62)).cast("double") / float(1 << 62))


def sample_per_file(raw: DataFrame, seed: int = 0, per: int = 100) -> DataFrame:
    """Exactly k = max(1, round(n / per)) distinct rows of each source file, uniformly without replacement.

    ``round`` is half to even, as in Python. Rows equal in ``row_id`` are copies
    and count as one.

    Rows are ranked by a seeded hash u in [0, 1). Per file, a histogram of u
    over ``SAMPLE_BUCKETS`` buckets finds the bucket where the k-th smallest
    falls: rows in lower buckets are all kept, and only that boundary bucket
    is ordered (by u, then row id). A file that holds a third of all rows
    therefore never needs to be sorted in one task. The histogram takes row ids
    alone, so whole rows are shuffled only if their bucket can be in the sample.
    """
    u = _uniform(seed)
    bucket = F.floor(u * SAMPLE_BUCKETS).cast("int")
    hist = (raw.select("source_file", "row_id").distinct()
            .groupBy("source_file", bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_c")))
    n = hist.groupBy("source_file").agg(F.sum("_c").alias("_n"))
    # n / per rounded half to even (2.5 -> 2, 3.5 -> 4), at least one row.
    k = F.greatest(F.lit(1), F.bround(F.col("_n") / per, 0).cast("long"))
    w = Window.partitionBy("source_file").orderBy("_b") \
        .rowsBetween(Window.unboundedPreceding, -1)
    cut = (hist.join(n, "source_file")
           .withColumn("_k", k)
           .withColumn("_below", F.coalesce(F.sum("_c").over(w), F.lit(0)))
           .where((F.col("_below") < F.col("_k")) & (F.col("_below") + F.col("_c") >= F.col("_k")))
           .select("source_file", F.col("_b").alias("_cut"), (F.col("_k") - F.col("_below"))
                   .alias("_take")))
    # One small row per file goes to all tasks.
    tagged = (raw.join(F.broadcast(cut), "source_file").withColumns({"_u": u, "_b": bucket})
              .where(F.col("_b") <= F.col("_cut")).distinct())
    whole = tagged.where(F.col("_b") < F.col("_cut"))
    edge = tagged.where(F.col("_b") == F.col("_cut"))
    wr = Window.partitionBy("source_file").orderBy("_u", "row_id")
    edge = edge.withColumn("_r", F.row_number().over(wr)).where(F.col("_r") <= F.col("_take"))
    return whole.select(*raw.columns).unionByName(edge.select(*raw.columns))
