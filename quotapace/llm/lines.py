"""Reversible removal of lines that several documents share.

``LineIndex`` keeps, for every long enough line, which documents hold it: an
exact reference table. One cuckoo filter per shard of the line hashes stands
before it. A line that its filter doesn't know is new, so only possible
repeats are looked up in the table when documents are added. Every line in the
table has a tag of its own in one filter, even if the filter took it for known
before. Deleting documents takes their references out again, and a line that
loses its last one takes its tag along; a line that falls back to one holder
is whole again.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructType

from quotapace.llm.words import mix, raw_texts, slices
from quotapace.session import stored

BLANKS = b" \t\n\v\f\r"
#: Distinct lines that one shard is meant for; it takes further filters if there are more.
SHARD_LINES = 1 << 19
SLOTS = 4
#: Share of a filter's slots that can be taken; beyond it, tags push each other around without end.
FULL = 0.95
#: A line with more than this part of all references to repeated lines is not gathered in one task.
COMMON_PART = 10_000
REFERENCE = "low bigint, high bigint, doc_id bigint"
TAGGED = "low bigint, high bigint, filter int"


class CuckooFilter:
    """A set of hashes as 16-bit tags in buckets of four; supports deletion.

    Each hash has two possible buckets, the second found from the first and
    the tag alone, so a tag can move without its hash. All methods work on
    arrays of distinct hashes.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter of the hashes, between 40 and 80 percent full."""
        bits = max(4, math.ceil(math.log2(max(len(hashes), 1) / SLOTS / 0.8)))
        while not (made := cls(np.zeros((1 << bits, SLOTS), np.uint16))).add(hashes):
            bits += 1
        return made

    @classmethod
    def read(cls, content: bytes) -> CuckooFilter:
        return cls(np.frombuffer(content, np.uint16).reshape(-1, SLOTS).copy())

    def with_more(self, hashes: np.ndarray) -> list[CuckooFilter]:
        """This filter with the hashes added, or a second one beside it if they don't fit."""
        full = CuckooFilter(self.slots.copy())
        return [full] if full.add(hashes) else [self, CuckooFilter.holding(hashes)]

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tag and both buckets of each hash."""
        spread = mix(hashes.view(np.uint64))
        tags = np.maximum(spread >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        first = (spread & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return tags, first, self.other(first, tags)

    def other(self, bucket: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(tags.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        tags, first, second = self.places(hashes)
        return ((self.slots[first] == tags[:, None]) | (self.slots[second] == tags[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray, steps: int = 500) -> bool:
        """Add hashes; false if the filter is too full, which leaves it unusable."""
        if np.count_nonzero(self.slots) + len(hashes) > FULL * self.slots.size:
            return False
        random = np.random.default_rng(len(hashes))
        tags, bucket, _ = self.places(hashes)
        for step in range(steps):
            if not len(tags):
                return True
            # One newcomer per bucket and step takes a free slot, or else pushes a tag out.
            chosen, taken = np.unique(bucket, return_index=True)
            free = self.slots[chosen] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), random.integers(0, SLOTS, len(chosen)))
            pushed = self.slots[chosen, slot]
            self.slots[chosen, slot] = tags[taken]
            rest = np.ones(len(tags), bool)
            rest[taken] = False
            out = pushed > 0
            moved = self.other(chosen[out], pushed[out])
            waiting = bucket[rest] if step % 2 else self.other(bucket[rest], tags[rest])
            tags, bucket = np.concatenate([tags[rest], pushed[out]]), np.concatenate([waiting, moved])
        return not len(tags)

    def remove(self, hashes: np.ndarray) -> None:
        """Take out one tag for each hash that is there."""
        for tag, *buckets in zip(*(part.tolist() for part in self.places(hashes))):
            for bucket in buckets:
                at = np.flatnonzero(self.slots[bucket] == tag)
                if len(at):
                    self.slots[bucket, at[0]] = 0
                    break


def filters_of(row: pa.Table) -> list[CuckooFilter]:
    """The filters of a shard, from its row or none."""
    return [CuckooFilter.read(slots) for slots in row.column("slots")[0].as_py()] if row.num_rows else []


def with_filters(lines: pa.Table, shard: int, filters: list[CuckooFilter]) -> pa.Table:
    """``lines`` and one more row, null but for the columns ``shard`` and ``slots``, that holds the filters."""
    own = pa.table([pa.array([shard], pa.int32()), pa.array([[one.slots.tobytes() for one in filters]], pa.list_(pa.binary()))],
                   ["shard", "slots"])
    return pa.concat_tables([lines, own], promote_options="default").select([*lines.column_names, "shard", "slots"])


def tag_lines(low: np.ndarray, filters: list[CuckooFilter]) -> int:
    """Add lines to the last filter, or to a new one if it is full; gives that filter's number."""
    filters[-1:] = filters[-1].with_more(low) if filters else [CuckooFilter.holding(low)]
    return len(filters) - 1


def line_hashes(text: bytes, least: int) -> tuple[list[bytes], list[bytes | None]]:
    """The lines of a text, and a 128-bit hash of each that is long enough to compare."""
    lines, hashes = text.split(b"\n"), []
    for line in lines:
        key = line.strip(BLANKS).lower()
        # Code points are the bytes that don't continue another.
        long = len(key) >= least and (len(key) >= 4 * least or len(key.decode("utf-8", "replace")) >= least)
        hashes.append(xxhash.xxh3_128_digest(key) if long else None)
    return lines, hashes


def line_references(docs: DataFrame, least: int = 10) -> DataFrame:
    """(low, high, doc_id): each comparable line of each document once."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [list(set(line_hashes(text, least)[1]) - {None}) for text in raw_texts(part.column("text"))]
            pairs = np.frombuffer(b"".join(h for own in found for h in own), np.int64).reshape(-1, 2)
            ids = np.repeat(part.column("doc_id").to_numpy(), [len(own) for own in found])
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(ids)],
                                  ["low", "high", "doc_id"])

    return (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(rows, REFERENCE))


def holders_of(references: DataFrame) -> DataFrame:
    """(low, high, owner, last, holders): the first and last document of each line, and its number of references.

    Every task first counts its own references, so a line that a third of all
    documents share reaches the next task as a few rows.
    """
    return references.groupBy("low", "high").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count("*").alias("holders"))


def lost_lines(references: DataFrame, repeated: DataFrame) -> DataFrame:
    """(doc_id, low): the lines that each document loses to their owners.

    A line is common if it has more than one in ``COMMON_PART`` of all references
    to repeated lines. There can't be ``COMMON_PART`` such lines, so their owners
    are sent to all tasks, and their references stay where they are. Only those
    of the other lines meet by line.
    """
    owners = stored(repeated)
    total = owners.agg(F.coalesce(F.sum("holders"), F.lit(0))).first()[0]
    common = F.col("holders") > total / COMMON_PART
    marked = references.join(F.broadcast(owners.where(common).select("low", "high", F.col("owner").alias("common_owner"))),
                             ["low", "high"], "left")
    rest = (marked.where("common_owner IS NULL").select(*references.columns)
            .join(owners.where(~common), ["low", "high"]).where("doc_id <> owner"))
    return (marked.where("doc_id <> common_owner").select("doc_id", "low")
            .union(rest.select("doc_id", "low")))


@dataclass
class LineIndex:
    """References of all lines, the filter that has each line's tag, the filters by shard, and the number of shards."""

    references: DataFrame
    tagged: DataFrame
    filters: DataFrame
    shards: int
    least: int = 10

    @classmethod
    def empty(cls, spark: SparkSession, lines: int = 0, least: int = 10) -> LineIndex:
        """An index without documents, with shards for about ``lines`` distinct lines."""
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(lines / SHARD_LINES))
        return cls(spark.createDataFrame([], REFERENCE), spark.createDataFrame([], TAGGED),
                   spark.createDataFrame([], "shard int, slots array<binary>"), shards, least)

    def _shard(self) -> Column:
        return F.pmod("high", F.lit(self.shards)).cast("int").alias("shard")

    def save(self, path: str) -> None:
        """Write the index to a new folder, from which ``open`` reads it in any later session."""
        self.references.write.parquet(f"{path}/references")
        self.tagged.write.parquet(f"{path}/tagged")
        self.filters.write.parquet(f"{path}/filters")
        # Written last, so a save that was stopped halfway can't be opened.
        (self.references.sparkSession.createDataFrame([(self.shards, self.least)], "shards int, least int")
         .coalesce(1).write.parquet(f"{path}/settings"))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LineIndex:
        """The index that ``save`` wrote to ``path``."""
        settings = spark.read.parquet(f"{path}/settings").first()
        references, tagged, filters = (spark.read.parquet(f"{path}/{part}") for part in ("references", "tagged", "filters"))
        return cls(references, tagged, filters, settings.shards, settings.least)

    def add(self, docs: DataFrame) -> tuple[LineIndex, DataFrame]:
        """The index with ``docs`` added, and the lines of ``docs`` that more than one document holds.

        The second table has (low, high, owner, holders): owner is the smallest
        doc_id among all holders, and holders their number, in which rows that
        repeat a doc_id count again. Documents already in the index must not be
        added again; remove them first.
        """
        fresh = stored(line_references(docs, self.least))
        held = holders_of(fresh)

        def admit(key: tuple, lines: pa.Table, old: pa.Table) -> pa.Table:
            low, filters = lines.column("low").to_numpy(), filters_of(old)
            seen = np.zeros(len(low), bool)
            for one in filters:
                seen |= one.has(low)
            number = tag_lines(low[~seen], filters)
            lines = lines.select(["low", "high", "owner", "last", "holders"]).append_column(
                "filter", pa.array(np.full(len(low), number), pa.int32(), mask=seen))
            return with_filters(lines, key[0].as_py(), filters)

        admitted = stored(
            held.withColumn("shard", self._shard()).groupBy("shard").cogroup(self.filters.groupBy("shard"))
            .applyInArrow(admit, "low bigint, high bigint, owner bigint, last bigint, holders bigint, filter int, "
                                 "shard int, slots array<binary>"))
        lines = admitted.where("slots IS NULL")
        possible = lines.where("filter IS NULL").select("low", "high")
        known = stored(holders_of(self.references).join(possible, ["low", "high"])
                       .select("low", "high", F.struct("owner", "last", "holders").alias("known")))
        repeated = (lines.join(known, ["low", "high"], "left")
                    .select("low", "high", F.least("owner", "known.owner").alias("owner"),
                            F.greatest("last", "known.last").alias("last"),
                            (F.col("holders") + F.coalesce("known.holders", F.lit(0))).alias("holders"))
                    .where("owner < last").drop("last"))

        def admit_mistaken(key: tuple, lines: pa.Table, old: pa.Table) -> pa.Table:
            low, filters = lines.column("low").to_numpy(), filters_of(old)
            number = tag_lines(low, filters) if len(low) else 0
            lines = lines.select(["low", "high"]).append_column("filter", pa.array(np.full(len(low), number), pa.int32()))
            return with_filters(lines, key[0].as_py(), filters)

        # New lines that a filter took for known share a tag with another line, and need their own.
        mistaken = possible.join(known, ["low", "high"], "left_anti").withColumn("shard", self._shard())
        filters = admitted.where("slots IS NOT NULL").select("shard", "slots")
        late = stored(mistaken.groupBy("shard").cogroup(filters.groupBy("shard"))
                      .applyInArrow(admit_mistaken, f"{TAGGED}, shard int, slots array<binary>"))
        tagged = (self.tagged.union(lines.where("filter IS NOT NULL").select("low", "high", "filter"))
                  .union(late.where("slots IS NULL").select("low", "high", "filter")))
        return LineIndex(self.references.union(fresh), tagged, late.where("slots IS NOT NULL").select("shard", "slots"),
                         self.shards, self.least), repeated

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents named in the column ``doc_id``."""
        gone = doc_ids.select("doc_id").distinct()
        left = stored(self.references.join(gone, "doc_id", "left_anti").select("low", "high", "doc_id"))
        orphans = stored(self.references.join(gone, "doc_id", "left_semi").select("low", "high").distinct()
                         .join(left.select("low", "high").distinct(), ["low", "high"], "left_anti")
                         .join(self.tagged, ["low", "high"]))

        def discard(key: tuple, lines: pa.Table, old: pa.Table) -> pa.Table:
            low, number, filters = lines.column("low").to_numpy(), lines.column("filter").to_numpy(), filters_of(old)
            for place, one in enumerate(filters):
                one.remove(low[number == place])
            return with_filters(lines.slice(0, 0).select(["low"]), key[0].as_py(), filters).select(["shard", "slots"])

        filters = stored(orphans.withColumn("shard", self._shard()).groupBy("shard")
                         .cogroup(self.filters.groupBy("shard")).applyInArrow(discard, "shard int, slots array<binary>"))
        tagged = stored(self.tagged.join(orphans.select("low", "high"), ["low", "high"], "left_anti"))
        return LineIndex(left, tagged, filters, self.shards, self.least)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, repeated: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, with the columns n_lines (before) and n_dropped.

    ``index`` and ``repeated`` (low, high, owner, holders) are what ``LineIndex.add``
    gave for these documents; every document but the owner loses the line,
    however often it holds it. Lines are compared without ASCII white space at
    both ends and with A-Z as a-z; shorter ones than the index's ``least``
    code points always stay. A null or empty text
    is one empty line. A row without doc_id owns nothing and loses nothing.
    Rows that repeat a doc_id are copies of one document and stay alike. All
    other columns stay, except for ones named like the two new ones.
    """
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_lines", "n_dropped")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("of"), *others).alias("rest"))
    least = index.least
    gone = (lost_lines(index.references, repeated)
            .groupBy(F.col("doc_id").alias("line_doc")).agg(F.collect_set("low").alias("gone")))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, dropped, texts = [], [], []
            for text, lost in zip(raw_texts(part.column("text")), part.column("gone").to_pylist()):
                if lost:
                    lost = set(lost)
                    lines, hashes = line_hashes(text, least)
                    kept = [line for line, own in zip(lines, hashes)
                            if own is None or int.from_bytes(own[:8], "little", signed=True) not in lost]
                    sizes.append(len(lines))
                    dropped.append(len(lines) - len(kept))
                    texts.append(b"\n".join(kept))
                else:
                    sizes.append(text.count(b"\n") + 1)
                    dropped.append(0)
                    texts.append(text)
            yield pa.record_batch([part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
                                   part.column("rest"), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())],
                                  ["doc_id", "text", "rest", "n_lines", "n_dropped"])

    joined = packed.join(gone, F.col("doc_id") == F.col("line_doc"), "left").select("doc_id", "text", "rest", "gone")
    schema = StructType(packed.schema.fields).add("n_lines", LongType()).add("n_dropped", LongType())
    return joined.mapInArrow(rows, schema).select(
        "doc_id", "text", *[F.col("rest")[name].alias(name) for name in others], "n_lines", "n_dropped")
