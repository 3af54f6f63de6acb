"""Keeping the documents that resemble a trusted sample, by importance resampling.

Two generative models count hashed n-grams: one over the target text, one over
all raw text. A document's importance is the mean log ratio of the two models
over its n-grams. Adding Gumbel noise and keeping the k highest draws k
documents without replacement in proportion to importance.

The n-grams are words, runs of punctuation, and one shared bigram for a word
that follows itself, the mark of generated filler.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quotapace.llm.decontaminate import TABLE
from quotapace.llm.words import WordHashes, mix, raw_texts, slices, split_words
from quotapace.session import stored

#: Hashed n-gram counters of each model.
CELLS = 1 << 18
#: The opposite of TABLE: letters and digits separate, punctuation stays.
SIGNS = bytes(i if TABLE[i] == 32 and i > 32 else 32 for i in range(256))
REPEAT = 77
#: N-grams of ratio one added to every text, so that a few words don't decide.
NEUTRAL = 30


def ngram_cells(texts: list[bytes], cache: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Counter number of every n-gram, and the row of the text it comes from."""
    cells, rows = [], []
    for table, salt in ((TABLE, 0), (SIGNS, 1)):
        words, counts = split_words(texts, table)
        hashes = cache.of(words) + np.uint64(salt)
        row = np.repeat(np.arange(len(texts)), counts)
        cells.append(mix(hashes) % np.uint64(CELLS))
        rows.append(row)
        if not salt:
            again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))
            cells.append(np.full(len(again), REPEAT, np.uint64))
            rows.append(row[again])
    return np.concatenate(cells).astype(np.int64), np.concatenate(rows)


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How often each counter's n-grams occur in all texts."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, cache = np.zeros(CELLS, np.int64), WordHashes()
        for part in slices(batches):
            total += np.bincount(ngram_cells(raw_texts(part.column("text")), cache)[0], minlength=CELLS)
        cell = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    found = docs.select("text").mapInArrow(rows, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(CELLS)
    out[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray, smoothing: float, evidence: float = 3.0) -> np.ndarray:
    """Log ratio of target counts to raw counts scaled to the target's size, zero at most.

    An n-gram that a small target holds more often than raw text says more
    about the sample than about quality, so it earns nothing. Neither does one
    of which the target would hold fewer than ``evidence`` if it were raw.
    """
    ratios = np.minimum(np.log((target + smoothing) / (raw + smoothing)), 0.0)
    return np.where(raw >= evidence, ratios, 0.0)


def parting_score(scores: np.ndarray, wanted: np.ndarray) -> float:
    """The score from which on most wanted and fewest unwanted documents lie, as shares of their kinds.

    Without unwanted documents everything is above it, without wanted ones nothing.
    """
    if wanted.all():
        return float("-inf")
    if not wanted.any():
        return float("inf")
    values, place = np.unique(scores, return_inverse=True)
    gain = np.bincount(place, np.where(wanted, 1 / wanted.sum(), -1 / (~wanted).sum()))
    best = int(np.argmax(np.cumsum(gain[::-1])[::-1]))
    return float((values[best - 1] + values[best]) / 2) if best else float("-inf")


def resample(docs: DataFrame, target: DataFrame, share: float | None = None, unwanted: DataFrame | None = None,
             sharpness: float = 300.0, smoothing: float = 0.3, seed: int = 42) -> DataFrame:
    """(doc_id, importance, score, kept) of every row of ``docs`` (doc_id, text, ...).

    ``target`` holds the rows of ``docs`` known to be of the wanted kind,
    ``unwanted`` those known not to be; their ids are sent to every task.
    ``share`` is the part of all rows to keep. Without it, as many are kept as
    have at least the score that best parts the two kinds. A target document
    is judged by the rest of the target, so that it has no advantage over
    unknown ones like it.

    ``score`` is ``sharpness`` times the importance plus Gumbel noise
    that the seed and doc_id fix, so reruns agree; exactly that many
    rows with the highest scores are kept, and more only where rows tie at
    the border. Null, empty and sign-free texts have importance 0. An empty
    target makes every importance equal. Other columns are ignored.
    """
    wanted, every = ngram_counts(target), ngram_counts(docs)
    counts = docs.sparkSession.sparkContext.broadcast((wanted, every * (wanted.sum() / max(every.sum(), 1.0))))
    kind = docs.schema["doc_id"].dataType.simpleString()
    known = target.select("doc_id", F.lit(True).alias("wanted"))
    if unwanted is not None:
        known = known.union(unwanted.select("doc_id", F.lit(False)))
    known = known.groupBy("doc_id").agg(F.min("wanted").alias("wanted"))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, (inside, raw) = WordHashes(), counts.value
        table = log_ratios(inside, raw, smoothing)
        for part in slices(batches):
            cells, row = ngram_cells(raw_texts(part.column("text")), cache)
            ratios = table[cells]
            own = np.flatnonzero(part.column("wanted").fill_null(False).to_numpy(zero_copy_only=False)[row])
            if len(own):
                _, place, n = np.unique(row[own] * CELLS + cells[own], return_inverse=True, return_counts=True)
                ratios[own] = log_ratios(np.maximum(inside[cells[own]] - n[place], 0), raw[cells[own]], smoothing)
            mean = np.bincount(row, ratios, part.num_rows) / (np.bincount(row, minlength=part.num_rows) + NEUTRAL)
            yield pa.record_batch([part.column("doc_id"), part.column("wanted"), pa.array(mean)],
                                  ["doc_id", "wanted", "importance"])

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    scored = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left")
                    .mapInArrow(rows, f"doc_id {kind}, wanted boolean, importance double")
                    .withColumn("score", sharpness * F.col("importance") - F.log(-F.log(uniform))))
    if share is None:
        examples = scored.where("wanted IS NOT NULL").dropDuplicates(["doc_id"]).select("score", "wanted").toArrow()
        border = parting_score(*(column.to_numpy() for column in examples.columns))
    else:
        border = kth_highest(scored, "score", round(share * scored.count()))
    return scored.select("doc_id", "importance", "score", (F.col("score") >= F.lit(border)).alias("kept"))


def kth_highest(df: DataFrame, column: str, k: int) -> float:
    """The k-th highest value of a double column, exactly, by counting ever finer intervals."""
    if k <= 0:
        return float("inf")
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None or k >= df.count():
        return float("-inf")
    above = 0
    while low < high:
        width = (high - low) / 4096
        if low + width == low:
            break
        cell = F.least(F.floor((F.col(column) - F.lit(low)) / F.lit(width)), F.lit(4095))
        counts = (df.where(F.col(column).between(low, high)).groupBy(cell.alias("cell"))
                  .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                  .orderBy(F.desc("cell")).collect())
        for row in counts:
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n
    return low
