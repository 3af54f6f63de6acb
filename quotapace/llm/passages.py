"""Removing passages that occur more than once, word for word.

Fixed-block anchors find them. Every document is cut into non-overlapping
reference blocks, about half a passage long, so that each repeated passage
contains one whole block of its other occurrence. All rolling windows of block
length probe the index of these blocks; where one hits, the passages around it
are extended to full length and compared exactly, and overlapping repeats join
into maximal ones.

Both comparisons count equal windows instead of pairing them. A chunk of
documents sends each bucket its distinct window hashes once, and gets back one
bit per hash: repeated or not. A passage that a third of all documents share
thus costs a row entry per chunk, not per pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quotapace.llm.tables import text_bytes
from quotapace.llm.words import (MULTIPLIERS, WordHashes, covered, inside, per_text, raw_texts, split_words,
                                 window_hashes)

#: Text held by one task at a time; a single longer document stays whole.
CHUNK_BYTES = 8 << 20
#: Low bits of a sent hash: the window repeats within its chunk; it may serve as a reference.
REPEATS, REFERENCE = 1, 2
SENT = "chunk int, step int, bucket int, hashes binary"
ANSWER = "chunk int, step int, bucket int, repeated binary"


class Census:
    """The distinct windows of one chunk, by bucket and hash."""

    def __init__(self, hashes: np.ndarray, spread: np.ndarray, reference: np.ndarray, buckets: int, kind: str):
        values = (hashes >> np.uint64(64 - 8 * np.dtype(kind).itemsize)).astype(kind) & np.dtype(kind).type(~np.uint64(3))
        bucket = (spread % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(values)
        order = order[np.argsort(bucket[order], kind="stable")]
        values, bucket = values[order], bucket[order]
        new = np.ones(len(order), bool)
        new[1:] = (values[1:] != values[:-1]) | (bucket[1:] != bucket[:-1])
        starts = np.flatnonzero(new)
        marks = (np.diff(starts, append=len(order)) > 1) * REPEATS
        if len(starts):
            marks = marks + np.logical_or.reduceat(reference[order], starts) * REFERENCE
        self.values = values[starts] | marks.astype(kind)
        self.edges = np.searchsorted(bucket[starts], np.arange(buckets + 1))
        self.entry = np.empty(len(order), np.int64)
        self.entry[order] = np.cumsum(new) - 1

    def rows(self, chunk: int, step: int) -> pa.Table:
        full = np.flatnonzero(np.diff(self.edges)).astype(np.int32)
        sent = [self.values[self.edges[b]:self.edges[b + 1]].tobytes() for b in full]
        fixed = [np.full(len(full), value, np.int32) for value in (chunk, step)]
        return pa.table([*map(pa.array, fixed), pa.array(full), pa.array(sent, pa.binary())],
                        ["chunk", "step", "bucket", "hashes"])

    def repeated(self, answers: pa.Table, step: int) -> np.ndarray:
        """For each window, whether an answer says that it occurs again."""
        found = np.zeros(len(self.values), bool)
        for own, bucket, bits in zip(*(answers.column(name).to_pylist() for name in ("step", "bucket", "repeated"))):
            if own == step:
                low, high = self.edges[bucket], self.edges[bucket + 1]
                found[low:high] = np.unpackbits(np.frombuffer(bits, np.uint8), count=high - low)
        return found[self.entry]


def answer(kind: str) -> Callable[[pa.Table], pa.Table]:
    """Task function over one bucket: which sent hashes occur again, at least once as a reference."""

    def rows(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(sent, kind) for sent in table.column("hashes").to_pylist()]
        values = np.concatenate(parts)
        order = np.argsort(values)
        plain = values[order] >> 2
        starts = np.flatnonzero(np.concatenate([[True], plain[1:] != plain[:-1]]))
        lengths = np.diff(starts, append=len(plain))
        marks = np.bitwise_or.reduceat(values[order] & 3, starts)
        again = ((lengths > 1) | (marks & REPEATS > 0)) & (marks & REFERENCE > 0)
        found = np.empty(len(values), bool)
        found[order] = np.repeat(again, lengths)
        ends = np.cumsum([len(part) for part in parts])
        bits = [np.packbits(found[end - len(part):end]).tobytes() if found[end - len(part):end].any() else None
                for end, part in zip(ends, parts)]
        out = table.select(["chunk", "step", "bucket"]).append_column("repeated", pa.array(bits, pa.binary()))
        return out.filter(out.column("repeated").is_valid())

    return rows


class Chunk:
    """Word hashes of one chunk's documents, with the two rounds of windows over them."""

    def __init__(self, table: pa.Table, length: int, buckets: int):
        self.words, self.counts = split_words(raw_texts(table.column("text").combine_chunks()))
        self.hashes = WordHashes().of(self.words)
        self.length, self.block, self.buckets = length, (length + 1) // 2, buckets

    def _windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.flatnonzero(inside(self.counts, size))
        return (starts, *(window_hashes(self.hashes, size, m)[starts] for m in MULTIPLIERS))

    def blocks(self) -> Census:
        """Every rolling window of block length; those at multiples of it are the references."""
        self.block_starts, hashes, spread = self._windows(self.block)
        place = self.block_starts - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)[self.block_starts]
        return Census(hashes, spread, place % self.block == 0, self.buckets, "<u4")

    def passages(self, answers: pa.Table) -> Census:
        """The full windows around anchored blocks, the only ones that can occur again."""
        anchored = self.block_starts[self.blocks().repeated(answers, 1)]
        hits = np.zeros(len(self.hashes) + 1, np.int64)
        hits[anchored + 1] = 1
        hits = np.cumsum(hits)
        starts, hashes, spread = self._windows(self.length)
        near = hits[starts + self.length - self.block + 1] > hits[starts]
        self.starts = starts[near]
        return Census(hashes[near], spread[near], np.ones(len(self.starts), bool), self.buckets, "<u8")


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every row of ``docs`` (doc_id, text, ...).

    A word goes if it lies in a run of ``length`` words of one document that
    also starts anywhere else, in the same document or another. All runs are
    judged on the input. ``text`` holds the words left, joined by one space.
    Words are what stands between ASCII white space. Null and empty texts have
    no words; a repeated row repeats its passages, so both lose them. Other
    columns are ignored.
    """
    size = text_bytes(docs)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = max(partitions, math.ceil(size / CHUNK_BYTES))
    # A bucket sees about 2 million windows, at one for every six bytes of text.
    buckets = max(2 * partitions, math.ceil(size / 6 / (1 << 21)))
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(chunks))
                        .cast("int").alias("chunk"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def send_blocks(key: tuple, table: pa.Table) -> pa.Table:
        return Chunk(table, length, buckets).blocks().rows(key[0].as_py(), 1)

    def send_passages(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(table, length, buckets)
        chunk.blocks()
        return chunk.passages(answers).rows(key[0].as_py(), 2)

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(table, length, buckets)
        chunk.blocks()
        again = chunk.passages(answers).repeated(answers, 2)
        gone = covered(chunk.starts[again], length, len(chunk.words))
        ends = np.cumsum(chunk.counts)
        kept = [b" ".join(chunk.words[i] for i in range(end - n, end) if not gone[i]) if lost else
                b" ".join(chunk.words[end - n:end])
                for end, n, lost in zip(ends, chunk.counts, per_text(gone, chunk.counts))]
        return pa.table([table.column("doc_id"), pa.array(chunk.counts), pa.array(per_text(gone, chunk.counts)),
                         pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    grouped = texts.groupBy("chunk")
    anchors = grouped.applyInArrow(send_blocks, SENT).groupBy("bucket").applyInArrow(answer("<u4"), ANSWER)
    windows = grouped.cogroup(anchors.groupBy("chunk")).applyInArrow(send_passages, SENT)
    repeats = windows.groupBy("bucket").applyInArrow(answer("<u8"), ANSWER)
    return grouped.cogroup(anchors.union(repeats).groupBy("chunk")).applyInArrow(
        cut, f"doc_id {kind}, n_words bigint, n_removed bigint, text string")
