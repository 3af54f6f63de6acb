"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source gets a target: its weight's share of the wanted words, but no more
than a set number of passes over its own text. The wanted words are cut into
equal blocks, and blocks go to the sources with the highest quotients, target /
(2 * blocks so far + 1). A source's blocks are shared out in the same way to
groups of shards, and a group's blocks to its shards, so every shard gets a
whole quota of its own. In a shard, documents
lie in seeded order, and the quota is taken from there, in whole passes and
one run of blocks that begins at a seeded place.

Everything is built from Spark's own functions. Windows run over shards of
bounded size and over the sources, never over all documents of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quotapace.session import stored

BLOCK_WORDS = 32
SHARD_WORDS = 1 << 19
#: Shards that are ranked together; a source's blocks go to such groups first.
SHARDS_TOGETHER = 1 << 10
#: White space as in the line and word rules of the other operators.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float], passes: float, total: float) -> DataFrame:
    """Add ``target`` to (source, source_size): ``total`` times all sizes, shared by weight under caps.

    Sources take the weights in turn, in code point order, null last. No
    target exceeds ``passes`` times the source's size; what is cut off is
    shared again among the others.
    """
    every = Window.partitionBy()
    turn = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", passes * F.col("source_size"))
    # Sources reach their caps in order of cap / weight as the common level rises.
    reached = every.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_first())
    before = reached.rowsBetween(Window.unboundedPreceding, -1)
    levels = (capped.withColumn("wanted", total * F.sum("source_size").over(every))
              .withColumn("filled", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              .withColumn("sharing", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", (F.col("wanted") - F.col("filled")) / F.col("sharing"))
              # The level that holds is the one of the first source that stays below its cap.
              .withColumn("final", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(
                  F.col("cap") / F.col("weight"), "level"))).over(every)["level"]))
    return levels.select("source", "source_size",
                         F.least("cap", F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))).alias("target"))


def sainte_lague(claims: DataFrame, group: list[str], seats: Column) -> DataFrame:
    """Add ``quota`` to ``claims``: whole seats by highest quotients of ``claim`` within each group.

    ``seats`` is the group's number of seats. All but a few seats are certain
    from the claims alone; only those, about as many as there are claimants,
    are ranked by quotient. Ties go by the column ``name``.
    """
    within = Window.partitionBy(*group)
    share = F.col("claim") / F.greatest(F.sum("claim").over(within), F.lit(1e-300))
    spare = F.ceil(2 * F.col("rivals") * F.col("share")) + 2
    counted = (claims.withColumn("seats", seats).withColumn("share", share)
               .withColumn("rivals", F.count("*").over(within))
               .withColumn("certain", F.greatest(F.lit(0), F.floor(F.col("share") * F.col("seats")) - spare))
               .withColumn("open", F.col("seats") - F.sum("certain").over(within)))
    ranked = (counted.select("*", F.explode(F.sequence(F.lit(0), (2 * spare + F.ceil(F.col("share") * F.col("rivals"))).cast("int")))
                             .alias("step"))
              .withColumn("place", F.row_number().over(within.orderBy(
                  F.desc(F.col("claim") / (2 * (F.col("certain") + F.col("step")) + 1)), "name"))))
    names = claims.columns
    return (ranked.groupBy(*names, "certain")
            .agg(F.count_if((F.col("place") <= F.col("open")) & (F.col("claim") > 0)).alias("won"))
            .select(*names, (F.col("certain") + F.col("won")).alias("quota")))


def whole_passes(located: DataFrame, seed: int) -> DataFrame:
    """``taken`` rounded to whole passes over each document, within half a document for every group of shards.

    The words that a group takes from documents in part are given to the
    first of these in seeded order, as whole documents. There are about two
    such documents in a shard.
    """
    rest = F.col("taken") % F.greatest("size", F.lit(1))
    cut = located.withColumn("rest", rest).withColumn("in_part", rest > 0)
    together = Window.partitionBy("source", "together", "in_part")
    line = together.orderBy(F.xxhash64(F.lit(seed + 3), "doc_id"), "doc_id", "start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    parts = cut.where("in_part")
    # A document is taken if more than half of it lies before the end of the wanted words.
    full = F.sum("size").over(line) - F.col("size") / 2 < F.sum("rest").over(together)
    rounded = parts.withColumn("taken", F.col("taken") - F.col("rest") + F.when(full, F.col("size")).otherwise(0))
    return cut.where("NOT in_part").union(rounded.select(cut.columns))


def mix_sources(docs: DataFrame, weights: list[float], passes: int = 2, total: float = 1.5,
                seed: int = 42, whole: bool = False) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row of ``docs`` (doc_id, source, text, ...).

    ``size`` counts the words of a text, ``source_size`` and ``target`` belong
    to the document's source, ``taken`` is how many of its words the mix
    takes; beyond ``size`` they repeat, up to ``passes`` times. Null and empty
    texts have size 0 and give nothing. Null is a source of its own. Repeated
    rows count as often as they occur and share the same place. Other columns
    are ignored. With ``whole``, documents are taken in whole passes only.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                        .cast("bigint").alias("size"))
    sized = stored(sized)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, passes, total).withColumn("claim", F.col("target"))
                     .withColumn("name", F.coalesce("source", F.lit(""))).withColumn("all", F.lit(0)))
    wanted = F.round(F.sum("target").over(Window.partitionBy("all")) / BLOCK_WORDS)
    quotas = sainte_lague(targets, ["all"], wanted.cast("bigint")).select(
        F.col("source").alias("from"), "source_size", "target", F.col("quota").alias("source_quota"),
        F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS)).alias("shards"))
    quotas = stored(quotas)

    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = stored(sized.join(quotas, F.col("source").eqNullSafe(F.col("from")))
                    .select("doc_id", "source", "size", "source_size", "target", "source_quota",
                            F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.col("shards")).alias("shard"))
                    .withColumn("together", F.floor(F.col("shard") / SHARDS_TOGETHER)))
    shards = stored(placed.groupBy("source", "together", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
                    .withColumn("claim", F.col("shard_size").cast("double")).withColumn("name", F.col("shard")))
    groups = (shards.groupBy("source", "together", "source_quota").agg(F.sum("claim").alias("claim"))
              .withColumn("name", F.col("together")))
    group_quotas = sainte_lague(groups, ["source"], F.col("source_quota")).select(
        F.col("source").alias("of_source"), F.col("together").alias("of_group"), F.col("quota").alias("group_quota"))
    claims = shards.join(group_quotas, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("together") == F.col("of_group")))
    shares = sainte_lague(claims.select(*shards.columns, "group_quota"), ["source", "together"], F.col("group_quota")).select(
        F.col("source").alias("in_source"), F.col("shard").alias("in_shard"), "shard_size",
        F.least(F.col("quota") * BLOCK_WORDS, passes * F.col("shard_size")).alias("words"))

    line = Window.partitionBy("source", "shard").orderBy(order, "doc_id", "size")
    stop = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    located = placed.withColumn("stop", stop).withColumn("start", F.col("stop") - F.col("size")).join(
        shares, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard")))
    # Whole passes, then one run of blocks from a seeded block on, around the end if need be.
    size = F.greatest("shard_size", F.lit(1))
    part = F.col("words") % size
    begin = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), F.ceil(size / BLOCK_WORDS)) * BLOCK_WORDS

    def overlap(low: Column, high: Column) -> Column:
        return F.greatest(F.lit(0), F.least("stop", high) - F.greatest("start", low))

    taken = (F.floor(F.col("words") / size) * F.col("size") + overlap(begin, F.least(begin + part, size))
             + overlap(F.lit(0), begin + part - size))
    located = located.withColumn("taken", taken.cast("bigint"))
    if whole:
        located = whole_passes(stored(located.select("doc_id", "source", "size", "source_size", "target", "together", "start",
                                                     "taken")), seed)
    return located.select("doc_id", "size", "source_size", "target", "taken")
