"""Approximate nearest neighbours by cosine, from an inverted multi-index.

Directions are cut into two halves, and each half is quantised by a codebook of
its own. A pair of centroids is a cell, so two small codebooks make many fine
cells. A query takes cells by the sum of its distances to both centroids, from a
heap, until they hold a set share of all rows, and exact cosines rank these.

The share is measured: it is what known neighbours within the sample need to be
found with the wanted recall. Neighbours in a sample lie farther away than those
among all rows, so they need more. Clustered vectors need a small share, while
random ones in many dimensions need up to half of all rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quotapace.llm.blocks import query_blocks
from quotapace.session import stored

#: Rows that codebooks and share are learnt from, chosen by a hash of their ids.
SAMPLE_ROWS = 20_000
#: Rows of the sample whose neighbours are looked for to measure the share.
TRIALS = 400
#: Centroids of each half; fewer if the sample is small.
CENTROIDS = 64
STEPS = 12
SHARD_ROWS, SCORES = 1 << 12, 1 << 22
#: More than a matrix product can be off by, so that exact cosines decide.
MARGIN = 1e-9


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector as doubles) of the rows that have a direction: no nulls, all finite, not all zero."""
    finite = F.expr("vec_id IS NOT NULL AND embedding IS NOT NULL AND "
                    "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)")
    return embeddings.where(finite).select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def directions(vectors: np.ndarray) -> np.ndarray:
    largest = abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / largest
    return scaled / lengths(scaled)[:, None]


def codebook(rows: np.ndarray, size: int) -> np.ndarray:
    """Centroids of ``rows``, by k-means from evenly spaced ones."""
    centroids = rows[np.linspace(0, len(rows) - 1, size).astype(int)].copy()
    for _ in range(STEPS):
        nearest = distances(rows, centroids).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less each row's own square, which is the same for all centroids."""
    return (centroids * centroids).sum(axis=1) - 2 * rows @ centroids.T


def nearest_cells(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """All cells by the sum of two distances, from a heap that holds the next cell of each row of pairs."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    low, high = first[rows].tolist(), second[columns].tolist()
    size, rows, columns = len(second), rows.tolist(), columns.tolist()
    heap = [(low[0] + high[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] * size + columns[j]
        if j + 1 < len(high):
            heapq.heappush(heap, (low[i] + high[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(low):
            heapq.heappush(heap, (low[i + 1] + high[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """All rows by cell, (cell, same, vec_id, vector), and what finds their cells."""

    rows: DataFrame
    codebooks: tuple[np.ndarray, np.ndarray]
    width: int
    #: Rows in each cell.
    counts: np.ndarray
    #: Part of all rows that a query looks at.
    share: float

    @classmethod
    def of(cls, vectors: DataFrame, k: int = 5, recall: float = 0.98, centroids: int = CENTROIDS) -> MultiIndex:
        """Index all of ``vectors`` (vec_id, vector), as from ``whole_vectors``, for searches of ``k`` neighbours."""
        width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow().combine_chunks()
        known = directions(matrix(sample.column("vector").chunk(0), width)) if len(sample) else np.zeros((1, width))
        half = (width + 1) // 2
        size = max(1, min(centroids, len(known) // 16))
        codebooks = codebook(known[:, :half], size), codebook(known[:, half:], size)

        def place(batches):
            for batch in batches:
                cells = cells_of(directions(matrix(batch.column("vector"), width)), codebooks)
                yield batch.append_column("cell", pa.array(cells))

        # Equal vectors stand together, and a cell of any size is cut by id.
        order = ["cell", "same", "vec_id"]
        rows = stored(vectors.select("vec_id", "vector").mapInArrow(place, "vec_id bigint, vector array<double>, cell bigint")
                      .withColumn("same", F.xxhash64("vector")).repartitionByRange(*order).sortWithinPartitions(*order))
        counts = np.zeros(size * size, np.int64)
        for cell, count in rows.groupBy("cell").count().collect():
            counts[cell] = count
        return cls(rows, codebooks, width, counts, needed_share(known, codebooks, counts, k, recall))

    def visited(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """For each query and cell, whether the query looks into it."""
        out = np.zeros((len(vectors), len(self.counts)), bool)
        enough = max(self.share * self.counts.sum(), k + 1)
        for own, first, second in zip(out, *half_distances(directions(vectors), self.codebooks)):
            held = 0
            for cell in nearest_cells(first, second):
                own[cell] = True
                held += self.counts[cell]
                if held >= enough:
                    break
        return out


def half_distances(known: np.ndarray, codebooks: tuple) -> tuple[np.ndarray, np.ndarray]:
    half = codebooks[0].shape[1]
    return distances(known[:, :half], codebooks[0]), distances(known[:, half:], codebooks[1])


def cells_of(known: np.ndarray, codebooks: tuple) -> np.ndarray:
    first, second = (part.argmin(axis=1) for part in half_distances(known, codebooks))
    return first * len(codebooks[1]) + second


def needed_share(known: np.ndarray, codebooks: tuple, counts: np.ndarray, k: int, recall: float) -> float:
    """Share of all rows to look at so that ``recall`` of the sample's own neighbours are among them."""
    cells, needed = cells_of(known, codebooks), []
    trials = known[:TRIALS]
    for row, (first, second) in enumerate(zip(*half_distances(trials, codebooks))):
        cosines = known @ known[row]
        cosines[row] = -2
        order = np.fromiter(nearest_cells(first, second), np.int64)
        held = np.zeros(len(counts))
        held[order] = np.cumsum(counts[order])
        needed.extend(held[cells[np.argpartition(-cosines, min(k, len(known) - 1))[:min(k, len(known) - 1)]]])
    return float(np.quantile(needed, recall, method="higher") / max(1, counts.sum())) if needed else 1.0


def nearest(index: MultiIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest rows found, by cosine.

    ``queries`` has vec_id and vector, as from ``whole_vectors``. Rows with the
    query's own vec_id don't compete; ties go to the smaller vec_id, and fewer rows
    than k give all of them. A shorter vector counts as filled up with zeros.
    Repeated rows count once, and other columns are ignored.
    """
    width, found = index.width, []
    rows = index.rows
    plan = MultiIndex(None, index.codebooks, width, index.counts, index.share)

    def visit(batches):
        for batch in batches:
            cells = np.packbits(plan.visited(matrix(batch.column("vector"), width), k), axis=1)
            yield batch.append_column("cells", pa.array([own.tobytes() for own in cells], pa.binary()))

    visits = stored(queries.select("vec_id", F.slice("vector", 1, width).alias("vector")).distinct()
                    .mapInArrow(visit, "vec_id bigint, vector array<double>, cells binary"))
    for block in query_blocks(visits):
        cells = np.frombuffer(b"".join(block.column("cells").to_pylist()), np.uint8).reshape(len(block), -1)
        sent = rows.sparkSession.sparkContext.broadcast((block.column("vec_id").to_numpy(), matrix(block.column("vector").chunk(0), width), cells))

        def search(batches, sent=sent):
            best = Nearest(*sent.value, k)
            for batch in batches:
                for start in range(0, batch.num_rows, SHARD_ROWS):
                    best.offer(batch.slice(start, SHARD_ROWS))
            yield best.batch()

        found.append(rows.mapInArrow(search, "query_id bigint, vec_id bigint, score double"))
    if not found:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, found).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


class Nearest:
    """The k nearest rows of each query of a block so far, in one task."""

    def __init__(self, names: np.ndarray, vectors: np.ndarray, cells: np.ndarray, k: int):
        self.names, self.vectors, self.cells, self.k = names, vectors, cells, k
        self.known, self.lengths = directions(vectors), lengths(vectors)
        self.entry = np.full(len(names), -np.inf)
        self.queries, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def offer(self, shard: pa.RecordBatch) -> None:
        """Compare rows of neighbouring cells with the queries that look into these."""
        same, ids = shard.column("same").to_numpy(), shard.column("vec_id").to_numpy()
        vectors, cells = matrix(shard.column("vector"), self.vectors.shape[1]), shard.column("cell").to_numpy()
        # Of equal vectors, only those with the smallest ids can be among the k nearest.
        later = np.zeros(len(ids), bool)
        later[self.k + 1:] = ((same[self.k + 1:] == same[:-self.k - 1]) & (ids[self.k + 1:] != ids[:-self.k - 1])
                              & (vectors[self.k + 1:] == vectors[:-self.k - 1]).all(axis=1))
        ids, vectors, cells = ids[~later], vectors[~later], cells[~later]
        known = directions(vectors).T
        looks = (self.cells[:, cells // 8] >> (7 - cells % 8).astype(np.uint8)) & 1
        who = np.flatnonzero(looks.any(axis=1))
        for start in range(0, len(who), max(1, SCORES // max(1, len(ids)))):
            part = who[start:start + max(1, SCORES // max(1, len(ids)))]
            cosines = self.known[part] @ known
            cosines[(looks[part] == 0) | (self.names[part, None] == ids)] = -np.inf
            least = self.entry[part]
            if len(ids) > self.k:
                least = np.maximum(least, np.partition(cosines, -self.k, axis=1)[:, -self.k])
            query, row = np.nonzero((cosines >= least[:, None] - MARGIN) & (cosines > -np.inf))
            self.keep(part[query], ids[row], vectors[row])

    def keep(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        products = (self.vectors[queries] * vectors).sum(axis=1)
        queries = np.concatenate([self.queries, queries])
        ids = np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, products / (self.lengths[queries[len(self.queries):]] * lengths(vectors))])
        order = np.lexsort((ids, -scores, queries))
        queries, ids, scores = queries[order], ids[order], scores[order]
        fresh = np.ones(len(ids), bool)
        fresh[1:] = (queries[1:] != queries[:-1]) | (ids[1:] != ids[:-1])
        queries, ids, scores = queries[fresh], ids[fresh], scores[fresh]
        place = np.arange(len(ids)) - np.searchsorted(queries, queries)
        self.entry[queries[place == self.k - 1]] = scores[place == self.k - 1]
        kept = place < self.k
        self.queries, self.ids, self.scores = queries[kept], ids[kept], scores[kept]

    def batch(self) -> pa.RecordBatch:
        return pa.record_batch([pa.array(self.names[self.queries]), pa.array(self.ids), pa.array(self.scores)],
                               ["query_id", "vec_id", "score"])
