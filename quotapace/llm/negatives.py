"""Hard negatives for contrastive training, with exact scores from packed products.

A hard negative is a row of another label that scores close to, but safely below,
one of the anchor's positives. Scores are integer inner products. The same
component of many candidates stands in separate fields of one wide integer, made
non-negative by a bias, so one multiplication per anchor component adds to all
their scores at once. The fields are wide enough that no sum runs into the next
one; taking the biases off leaves the exact scores.

Anchors are sent to the tasks in blocks of bounded size and held against all
rows twice: first for the positives, then, with their scores known, for the
negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quotapace.llm.blocks import query_blocks
from quotapace.llm.vectors import Best, matrix

#: Candidates packed into one set of wide integers.
PACKED_ROWS = 1 << 13


def fixed_point(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector): components as whole multiples of 1 / ``scale``, rounded down.

    Rows that lack an id, a label or a vector, or hold a null or non-finite component, are left out.
    """
    whole = F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND "
                   "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))")
    return embeddings.where(whole).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("string").alias("label"),
        F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"))


class Packed:
    """Candidates, one wide integer for each component."""

    def __init__(self, rows: np.ndarray, largest: int):
        """``largest`` bounds the biased components of the anchors to come."""
        self.bias = int(rows.min(initial=0))
        fields = (rows - self.bias).T.astype(np.uint64)
        self.count, self.sums = len(rows), rows.sum(axis=1)
        most = sum(int(column.max(initial=0)) for column in fields) * largest
        self.words = -(-most.bit_length() // 64)
        self.kind = np.uint32 if most < 1 << 32 else np.uint64
        if self.words > 1:
            wide = np.zeros((*fields.shape, self.words), np.uint64)
            wide[:, :, 0] = fields
            fields = wide
        self.integers = [int.from_bytes(np.ascontiguousarray(column, self.kind).tobytes(), "little") for column in fields]

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        """Each candidate's inner product with ``anchor``."""
        bias = int(anchor.min(initial=0))
        total = sum((int(x) - bias) * wide for x, wide in zip(anchor, self.integers))
        size = self.count * max(1, self.words) * np.dtype(self.kind).itemsize
        # Of a field over 64 bits the low ones are enough, since the scores themselves fit.
        fields = np.frombuffer(total.to_bytes(size, "little"), self.kind)[::max(1, self.words)].astype(np.int64)
        return fields + bias * (self.sums - len(anchor) * self.bias) + self.bias * int(anchor.sum())


def held_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids in order, labels and vectors of some thousand rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PACKED_ROWS):
            part = batch.slice(start, PACKED_ROWS)
            ids = part.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            labels = np.array(part.column("label").to_pylist(), dtype=np.str_)
            yield ids[order], labels[order], matrix(part.column("vector"), width)[order]


def by_label(labels: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    for label in np.unique(labels):
        yield label, np.flatnonzero(labels == label)


def best_rows(best: list[Best], keys: list[np.ndarray]) -> pa.RecordBatch:
    sizes = [len(own.ids) for own in best]
    columns = [np.repeat(key, sizes) for key in keys]
    columns += [np.concatenate([np.zeros(0, np.int64), *(getattr(own, part) for own in best)]) for part in ("ids", "scores")]
    return pa.record_batch([pa.array(column) for column in columns], [str(n) for n in range(len(columns))])


def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k best distinct vec_ids of all tasks for each key."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return (found.groupBy(*keys, "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def search(rows: DataFrame, task: Callable, schema: str, data: tuple) -> DataFrame:
    """``task(data, batches)`` over all rows; ``data`` is broadcast."""
    sent = rows.sparkSession.sparkContext.broadcast(data)
    return rows.mapInArrow(lambda batches: task(sent.value, batches), schema)


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), best negatives first.

    Both tables have vec_id, label and vector, an array of longs, as from
    ``fixed_point``. An anchor's positives are its highest-scoring other rows of
    the same label. For each, the best rows of other labels are taken whose score
    is from ``least`` to ``most`` percent of the positive's; ties go to the
    smaller vec_id, and where there are fewer, all are returned. Rows with a null
    in any of the three columns take no part, a shorter vector counts as filled up
    with zeros, repeated rows count once, and other columns are ignored.
    """
    columns = [F.col("vec_id").cast("bigint"), F.col("label").cast("string"), F.col("vector")]
    rows, anchors = (table.select(*columns).dropna() for table in (rows, anchors))

    def find_positives(sent, batches):
        ids, labels, vectors, largest = sent
        best = [Best(positives) for _ in ids]
        groups = list(by_label(labels))
        for held, own, held_vectors in held_rows(batches, vectors.shape[1]):
            for label, members in groups:
                same = np.flatnonzero(own == label)
                if len(same):
                    packed = Packed(held_vectors[same, :vectors.shape[1]], largest)
                    for a in members:
                        other = held[same] != ids[a]
                        best[a].offer(held[same][other], packed.scores(vectors[a])[other])
        yield best_rows(best, [ids])

    def find_negatives(sent, batches):
        (ids, labels, vectors, largest), pairs = sent
        best = {a: [Best(negatives) for _ in scores] for a, (_, scores) in pairs.items()}
        groups = [(label, [a for a in members if a in pairs]) for label, members in by_label(labels)]
        for held, own, held_vectors in held_rows(batches, vectors.shape[1]):
            packed = Packed(held_vectors[:, :vectors.shape[1]], largest)
            for label, members in groups:
                other = own != label
                for a in members:
                    scores, wanted = packed.scores(vectors[a]), pairs[a][1]
                    near = np.flatnonzero(other & (100 * scores >= least * wanted.min()) & (100 * scores <= most * wanted.max()))
                    near = near[np.argsort(-scores[near], kind="stable")]
                    falling = -100 * scores[near]
                    for list_, positive in zip(best[a], wanted):
                        first, end = np.searchsorted(falling, [-most * positive, 1 - least * positive])
                        chosen = near[first:end]
                        if len(chosen) and scores[chosen[0]] >= list_.entry:
                            # Some more than needed, for rows that are repeated.
                            list_.offer(held[chosen], scores[chosen])
        for a, (positive_ids, scores) in pairs.items():
            yield best_rows(best[a], [np.repeat(ids[a], len(scores)), positive_ids, scores])

    parts = []
    for block in query_blocks(anchors.distinct()):
        vectors = matrix(block.column("vector").chunk(0))
        largest = int((vectors.max(axis=1, initial=0) - vectors.min(axis=1, initial=0)).max())
        sent = (block.column("vec_id").to_numpy(), np.array(block.column("label").to_pylist(), dtype=np.str_), vectors, largest)
        found = search(rows, find_positives, "anchor_id bigint, vec_id bigint, score bigint", sent)
        chosen = ranked(found, ["anchor_id"], positives).select("anchor_id", "vec_id", "score").toArrow().to_pandas()
        groups = {anchor: (own["vec_id"].to_numpy(), own["score"].to_numpy()) for anchor, own in chosen.groupby("anchor_id")}
        pairs = {a: groups[anchor] for a, anchor in enumerate(sent[0]) if anchor in groups}
        found = search(rows, find_negatives, "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, "
                       "score bigint", (sent, pairs))
        parts.append(ranked(found, ["anchor_id", "positive_id", "positive_score"], negatives))
    if not parts:
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                                 "positive_score bigint, negative_score bigint")
    return reduce(DataFrame.union, parts).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                                 "positive_score", F.col("score").alias("negative_score"))
