"""Finding benchmark passages in training documents by winnowing.

A window is a run of words of a benchmark item. Its fingerprint is the
smallest hash among the short word n-grams inside it, so equal windows always
choose the same one: every shared passage of at least a window's length is
found. Document fingerprints meet the items' fingerprints in an equi-join, and
a hit is extended to the whole window, which must be equal as well; windows
that overlap join into longer spans.

Documents first pass a bit filter of the items' fingerprints. The filter has a
fixed size, so it can be sent to every task however many items there are, and
it only spares rows that the join would drop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quotapace.llm.words import MULTIPLIERS, WordHashes, inside, raw_texts, slices, split_words, window_hashes
from quotapace.session import stored

#: Bytes that separate words: ASCII other than letters and digits. Capitals A-Z become small.
TABLE = bytes(ord(chr(i).lower()) if i >= 128 or chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))
#: The filter has 2**FILTER_BITS bits, 8 MB.
FILTER_BITS = 26


def winnow(words: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and full hash of every run of ``size`` words."""
    grams = window_hashes(words, min(gram, size), MULTIPLIERS[1])
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    smallest = grams[:n].copy()
    for k in range(1, size - min(gram, size) + 1):
        np.minimum(smallest, grams[k:n + k], out=smallest)
    return smallest, window_hashes(words, size)


def item_windows(items: DataFrame, window: int, gram: int) -> DataFrame:
    """(item_id, size, fingerprint, hash): the windows of each item; a shorter item is one window."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for part in slices(batches):
            words, counts = split_words(raw_texts(part.column("text")), TABLE)
            hashes, ends = cache.of(words), np.cumsum(counts)
            for row in np.flatnonzero(counts):
                size = min(window, int(counts[row]))
                prints, full = winnow(hashes[ends[row] - counts[row]:ends[row]], size, gram)
                yield pa.record_batch([pa.repeat(part.column("item_id")[row].cast(pa.string()), len(full)),
                                       pa.repeat(pa.scalar(size, pa.int32()), len(full)),
                                       pa.array(prints.view(np.int64)), pa.array(full.view(np.int64))],
                                      ["item_id", "size", "fingerprint", "hash"])

    return (items.select("item_id", "text")
            .mapInArrow(rows, "item_id string, size int, fingerprint bigint, hash bigint").distinct())


def fingerprint_filter(windows: DataFrame) -> np.ndarray:
    """One bit for each value of the fingerprints' top bits."""
    slot = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    cells = windows.groupBy(F.shiftright(slot, 6).alias("cell")).agg(
        F.expr(f"bit_or(shiftleft(1L, CAST(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63 AS INT)))").alias("bits"))
    found = cells.toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[found.column("cell").to_numpy()] = found.column("bits").to_numpy()
    return out.view(np.uint64)


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """(doc_id, n_words, spans, item_ids) of every row of ``docs`` (doc_id, text, ...).

    ``items`` has item_id and text. ``spans`` lists the word ranges (start,
    stop; stop excluded) that any item's windows cover, merged and in order;
    ``item_ids`` the items with a window in the document, as sorted text.
    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters; A-Z equal a-z. Null and empty texts and items have no words
    and match nothing. An item without id marks its spans but isn't listed.
    Rows that repeat a doc_id count as copies. Other columns are ignored.
    """
    windows = stored(item_windows(items, window, gram))
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())
    known = docs.sparkSession.sparkContext.broadcast(fingerprint_filter(windows))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = "array<struct<start:int,size:int,fingerprint:bigint,hash:bigint>>"

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for part in slices(batches):
            words, counts = split_words(raw_texts(part.column("text")), TABLE)
            hashes, ends, hits = cache.of(words), np.cumsum(counts), []
            for size in sizes:
                prints, full = winnow(hashes, size, gram)
                slot = prints >> np.uint64(64 - FILTER_BITS)
                listed = known.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)
                at = np.flatnonzero((listed > 0) & inside(counts, size))
                hits.append(np.stack([at, np.full(len(at), size), prints[at].view(np.int64), full[at].view(np.int64)]))
            at, size, prints, full = np.concatenate(hits, axis=1) if hits else np.zeros((4, 0), np.int64)
            order = np.argsort(at, kind="stable")
            row = np.searchsorted(ends, at[order], side="right")
            fields = [pa.array((at[order] - (ends - counts)[row]).astype(np.int32)), pa.array(size[order].astype(np.int32)),
                      pa.array(prints[order]), pa.array(full[order])]
            offsets = np.searchsorted(row, np.arange(len(counts) + 1)).astype(np.int32)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(
                    pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "size", "fingerprint", "hash"]))],
                ["doc_id", "n_words", "hits"])

    scanned = stored(docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, n_words bigint, hits {found}"))
    hits = scanned.where(F.size("hits") > 0).select(F.col("doc_id").alias("hit_id"), F.inline("hits"))
    equal = hits.join(windows, ["size", "fingerprint", "hash"])
    # A window opens a new passage if all earlier ones end before it.
    in_order = Window.partitionBy("hit_id").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    passages = (equal.select("hit_id", "item_id", "start", (F.col("start") + F.col("size")).alias("stop"))
                .withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
                .withColumn("passage", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("hit_id", "passage")
                .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.collect_set("item_id").alias("ids")))
    by_doc = passages.groupBy("hit_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("item_ids"))
    return (scanned.select("doc_id", "n_words").join(by_doc, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
            .select("doc_id", "n_words",
                    F.coalesce("spans", F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, stop: INT>>)")).alias("spans"),
                    F.coalesce("item_ids", F.expr("CAST(array() AS ARRAY<STRING>)")).alias("item_ids")))
