"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's shingles
hash to a set bit. Documents whose fingerprints differ in few bits are linked,
and linked documents form a component.

Candidates come from matching blocks: the 64 bits are cut into ``max_distance
+ 2`` or more blocks, and two fingerprints within the distance agree in all
but ``max_distance`` of them, so they meet under at least one choice of
blocks. Within such a bucket a pivot table decides: each fingerprint's Hamming
distances to fixed reference fingerprints are computed once, a pair whose
distances to any reference differ by more than the limit can't be within it
(triangle inequality) and is discarded, and only the rest are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from quotapace.llm.graph import components
from quotapace.llm.words import raw_texts, slices, split_words
from quotapace.session import stored

SEED = 42
#: Reference fingerprints of the pivot table.
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 64, 16, dtype=np.uint64)
#: Longer buckets are linked by a spanning forest instead of pair by pair.
SHORT_RUN = 16
#: Still longer buckets are cut again first.
LONG_RUN = 256
#: More blocks would mean too many choices of blocks to agree on.
MOST_BLOCKS = 12


def fingerprint_texts(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """SimHash of each text over its word shingles; a text without words gives zero."""
    words, counts = split_words([text.lower() for text in texts])
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1]) if len(words) else ends
    shingles = np.maximum(counts - shingle_words + 1, np.minimum(counts, 1))
    last = np.cumsum(counts)
    # Position of each shingle's first word, text by text.
    before = np.cumsum(shingles) - shingles
    first = np.arange(int(shingles.sum())) + np.repeat(last - counts - before, shingles)
    final = np.minimum(first + shingle_words, np.repeat(last, shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in
                          zip(begins[first].tolist(), ends[final].tolist())), ">u8", len(first))
    out = np.zeros(len(texts), np.uint64)
    for row in np.flatnonzero(shingles):
        own = hashes[before[row]:before[row] + shingles[row]]
        bits = np.zeros(64, np.int64)
        for part in range(0, len(own), 1 << 16):
            bits += np.unpackbits(own[part:part + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
        out[row] = np.packbits(2 * bits > len(own)).view(">u8")[0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row; null texts read as empty."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = fingerprint_texts(raw_texts(part.column("text")), shingle_words)
            yield pa.record_batch([part.column("doc_id"), pa.array(found.view(np.int64))],
                                  ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, fingerprint bigint")


def pivot_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distance of each fingerprint to each reference."""
    return np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)


def linked(prints: np.ndarray, table: np.ndarray, left: np.ndarray, right: np.ndarray,
           max_distance: int) -> np.ndarray:
    """Which pairs are within the distance: the pivot table discards, the bits verify."""
    close = np.flatnonzero(np.abs(table[left] - table[right]).max(axis=1) <= max_distance)
    near = np.bitwise_count(prints[left[close]] ^ prints[right[close]]) <= max_distance
    return close[near]


def link_short_runs(prints: np.ndarray, run: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within the distance among rows of equal ``run``; rows of a run stand together."""
    table, lefts, rights = pivot_table(prints), [], []
    for step in range(1, SHORT_RUN):
        left = np.flatnonzero(run[step:] == run[:-step])
        if not len(left):
            break
        found = left[linked(prints, table, left, left + step, max_distance)]
        lefts.append(found)
        rights.append(found + step)
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *lefts]), np.concatenate([empty, *rights])


def split_runs(run: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Rows that stand in short runs of equal ``run``, and where each longer run lies; single rows are left out."""
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    lengths = np.diff(starts, append=len(run))
    short = np.flatnonzero(np.repeat((lengths > 1) & (lengths <= SHORT_RUN), lengths))
    return short, [slice(starts[k], starts[k] + lengths[k]) for k in np.flatnonzero(lengths > SHORT_RUN)]


def link_forest(prints: np.ndarray, group: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all rows within reach: fewer links than rows, however many pairs are close.

    Rows of equal ``group`` are joined already.
    """
    table = pivot_table(prints)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table, own = prints[order], table[order], group[order]
    lefts, rights = [], []
    lows = np.searchsorted(table[:, 0], table[:, 0] - max_distance)
    highs = np.searchsorted(table[:, 0], table[:, 0] + max_distance, side="right")
    for i in range(len(prints)):
        if (own == own[i]).all():
            break
        others = lows[i] + np.flatnonzero(own[lows[i]:highs[i]] != own[i])
        near = others[linked(prints, table, np.full(len(others), i), others, max_distance)]
        if len(near):
            joined, picks = np.unique(own[near], return_index=True)
            lefts += [order[i]] * len(picks)
            rights += order[near[picks]].tolist()
            own[np.isin(own, joined)] = own[i]
    return np.array(lefts, np.int64), np.array(rights, np.int64)


def joined_groups(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``group`` after joining the groups of linked rows; a group is named for its first row."""
    while (group[left] != group[right]).any():
        ends = group[left], group[right]
        parent = np.arange(len(group))
        np.minimum.at(parent, np.maximum(*ends), np.minimum(*ends))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        group = parent[group]
    return group


def link_long_run(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """One link from each row of a bucket to the first row that it reaches, if that is another.

    A bucket of many rows is cut again, by blocks of the bits in which its rows
    differ, so distant fingerprints that share a bucket are rarely compared.
    """
    masks = np.zeros(1, np.int64)
    if len(prints) > LONG_RUN:
        varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
        masks = np.array(block_masks(len(prints), max_distance, [k for k in range(64) if varying >> k & 1]), np.int64)
    group = np.arange(len(prints))
    for mask in masks.view(np.uint64):
        order = np.argsort(prints & mask, kind="stable")
        key = prints[order] & mask
        run = np.cumsum(np.diff(key, prepend=key[:1]) != 0)
        short, long = split_runs(run)
        left, right = link_short_runs(prints[order[short]], run[short], max_distance)
        group = joined_groups(group, order[short[left]], order[short[right]])
        for part in long:
            rows = order[part]
            left, right = link_forest(prints[rows], group[rows], max_distance)
            group = joined_groups(group, rows[left], rows[right])
    others = np.flatnonzero(group != np.arange(len(group)))
    return others, group[others]


def _links(prints: np.ndarray, ids: np.ndarray, run: np.ndarray, max_distance: int) -> pa.RecordBatch:
    short, long = split_runs(run)
    left, right = link_short_runs(prints[short], run[short], max_distance)
    lefts, rights = [ids[short[left]]], [ids[short[right]]]
    for own in long:
        a, b = link_long_run(prints[own], max_distance)
        lefts.append(ids[own][a])
        rights.append(ids[own][b])
    return pa.record_batch([pa.array(np.concatenate(lefts)), pa.array(np.concatenate(rights))], ["a", "b"])


def link_buckets(max_distance: int):
    """A task function over rows sorted by bucket; a bucket may span several batches."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            if waiting:
                bucket, key, prints, ids = np.concatenate(waiting, axis=1)
                run = np.cumsum((np.diff(bucket, prepend=bucket[0]) != 0) | (np.diff(key, prepend=key[0]) != 0))
                yield _links(prints.view(np.uint64), ids, run, max_distance)

        for batch in batches:
            if not batch.num_rows:
                continue
            own = np.stack([batch.column(name).to_numpy().astype(np.int64)
                            for name in ("choice", "key", "fingerprint", "first_id")])
            # Rows from the last change of bucket on may go on in the next batch.
            changes = np.flatnonzero((own[:2, 1:] != own[:2, :-1]).any(axis=0)) + 1
            fresh = bool(waiting) and (waiting[-1][:2, -1] != own[:2, 0]).any()
            if len(changes) or fresh:
                cut = changes[-1] if len(changes) else 0
                if cut:
                    waiting.append(own[:, :cut])
                yield from flush()
                waiting, own = [], own[:, cut:]
            waiting.append(own)
        yield from flush()

    return rows


def block_masks(count: int, max_distance: int, bits: Sequence[int] = range(64)) -> list[int]:
    """Masks of the blocks of ``bits`` to agree on, as signed longs.

    More blocks give longer keys, which keeps buckets of unrelated
    fingerprints at a few rows however many there are. Every choice finds
    every pair; only the work differs. Too few bits to cut give one empty mask.
    """
    most = min(len(bits), MOST_BLOCKS)
    blocks = next((b for b in range(max_distance + 2, most + 1)
                   if b == most or count <= 1 << (len(bits) * (b - max_distance) // b + 3)), max_distance)
    edges = [len(bits) * k // blocks for k in range(blocks + 1)] if blocks else [0]
    parts = [sum(1 << k for k in bits[low:high]) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text, ...).

    ``component_id`` is the smallest doc_id that the row reaches over links of
    at most ``max_distance`` differing bits. Documents with equal fingerprints
    count as one node, so copies are never paired. Null, empty and word-free
    texts share the fingerprint zero and link like any other. A row without
    doc_id gets its fingerprint's component, null if no other row has one.
    Repeated rows stay. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words))
    nodes = stored(marked.where("doc_id IS NOT NULL").groupBy("fingerprint")
                   .agg(F.min("doc_id").cast("bigint").alias("first_id")))
    masks = block_masks(nodes.count(), max_distance)
    choices = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
                        for k, mask in enumerate(masks)])
    # The full order makes a task that runs again choose the same links.
    buckets = (nodes.select("fingerprint", "first_id", F.inline(choices))
               .repartition("choice", "key").sortWithinPartitions("choice", "key", "fingerprint"))
    links = buckets.mapInArrow(link_buckets(max_distance), "a bigint, b bigint")
    roots = components(links)
    classes = stored(nodes.join(roots, F.col("first_id") == F.col("node"), "left")
                     .select(F.col("fingerprint").alias("print"), F.coalesce("root", "first_id").alias("component_id")))
    return (marked.join(classes, F.col("fingerprint") == F.col("print"), "left")
            .select("doc_id", "fingerprint", "component_id"))
