"""Exact top-k search by inner product over integer vectors, after MaxScore.

A query's terms are the vector dimensions, and a dimension's postings are all
rows' components. Within a shard of rows, a term can add no more than its
bound, the query's component times the best one in the postings. Once a query
has k results, its terms split: the non-essential ones, taken together, can't
lift a row over the k-th score. Only the essential postings are traversed; the
others are probed, strongest first, for the rows that still compete. Shards
are merged at the end.

Queries are taken in blocks of bounded size, each sent to every task and held
against all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

SHARD_ROWS = 4096
#: Queries sent to the tasks at a time.
BLOCK_QUERIES = 1 << 15
PROBES = 8


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows; a shorter one counts as filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


class Best:
    """The k best distinct rows of one query so far."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def entry(self) -> float:
        """The score that a row must reach to get in."""
        return self.scores[-1] if len(self.scores) == self.k else -math.inf

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))
        _, first = np.unique(ids[order], return_index=True)
        order = order[np.sort(first)[:self.k]]
        self.ids, self.scores = ids[order], scores[order]


def search_shard(postings: np.ndarray, ids: np.ndarray, query_id: int, query: np.ndarray, best: Best) -> None:
    """Offer ``best`` the rows of one shard that can still enter. ``postings`` has a row for each term."""
    ends = query[:, None] * np.stack([postings.min(axis=1), postings.max(axis=1)], axis=1)
    low, high = ends.min(axis=1), ends.max(axis=1)
    terms = np.argsort(low - high, kind="stable")
    # The most that the terms from each position on can add, and the score of a
    # row that has the least of all terms before that position.
    rest = np.append(np.cumsum(high[terms][::-1])[::-1], 0)
    reach = rest + np.insert(np.cumsum(low[terms]), 0, 0)
    hopeless = np.flatnonzero(reach < best.entry)
    essential = int(hopeless[0]) if len(hopeless) else len(terms)
    scores = query[terms[:essential]] @ postings[terms[:essential]]
    rows = np.flatnonzero((scores + rest[essential] >= best.entry) & (ids != query_id))
    scores = scores[rows]
    for at in range(essential, len(terms), PROBES):
        probed = terms[at:at + PROBES]
        scores = scores + query[probed] @ postings[np.ix_(probed, rows)]
        compete = scores + rest[min(at + PROBES, len(terms))] >= best.entry
        rows, scores = rows[compete], scores[compete]
    best.offer(ids[rows], scores)


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k rows of highest inner product.

    Both tables have vec_id and vector, an array of longs. Every row but those
    with the query's own vec_id competes; ties go to the smaller vec_id, and
    fewer rows than k give all of them. Missing components of a shorter vector
    count as zero. Rows without vec_id or vector, or with a null component,
    take no part. A repeated vec_id counts once: the smaller vector as query,
    the higher score as result. Other columns are ignored.
    """
    whole = F.expr("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    queries = queries.where(whole).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors = vectors.where(whole).select(F.col("vec_id").cast("bigint"), "vector")
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        names = part.column("vec_id").to_numpy().astype(np.int64)
        sent = vectors.sparkSession.sparkContext.broadcast((names, matrix(part.column("vector").combine_chunks())))

        def rows(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names, wanted = sent.value
            best = [Best(k) for _ in names]
            for batch in batches:
                for start in range(0, batch.num_rows, SHARD_ROWS):
                    shard = batch.slice(start, SHARD_ROWS)
                    held = matrix(shard.column("vector"), wanted.shape[1])[:, :wanted.shape[1]]
                    postings, ids = np.ascontiguousarray(held.T), shard.column("vec_id").to_numpy()
                    for own, query, name in zip(best, wanted, names):
                        search_shard(postings, ids, name, query, own)
            sizes = [len(own.ids) for own in best]
            yield pa.record_batch([pa.array(np.repeat(names, sizes)),
                                   pa.array(np.concatenate([np.zeros(0, np.int64), *(own.ids for own in best)])),
                                   pa.array(np.concatenate([np.zeros(0, np.int64), *(own.scores for own in best)]))],
                                  ["query_id", "vec_id", "score"])

        one = vectors.mapInArrow(rows, "query_id bigint, vec_id bigint, score bigint")
        found = one if found is None else found.union(one)
    ranked = (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
