"""Words and their hashes, for functions that run inside tasks.

Texts are handled as UTF-8 bytes in slices of a few megabytes, so memory per
task doesn't depend on how many rows Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 21
#: Odd multipliers of the two independent window hashes.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; a longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, stop in zip(starts, np.append(starts[1:], batch.num_rows)):
            yield batch.slice(start, stop - start)


def raw_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null reads as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [text or b"" for text in column.cast(kind).to_pylist()]


def split_words(texts: list[bytes], table: bytes | None = None) -> tuple[list[bytes], np.ndarray]:
    """All words between ASCII white space in text order, and the number of words of each text.

    ``table`` maps each byte first, as ``bytes.translate`` does.
    """
    parts = [(text.translate(table) if table else text).split() for text in texts]
    return list(chain.from_iterable(parts)), np.fromiter(map(len, parts), np.int64, len(parts))


class WordHashes(dict):
    """XXH64 of words; a distinct word is hashed once while it stays in the bounded cache."""

    LIMIT = 1 << 19

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(multiplier: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    both = []
    for base in (multiplier, pow(multiplier, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def window_hashes(words: np.ndarray, size: int, multiplier: int = MULTIPLIERS[0]) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, equal runs alike, in one pass for any size."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _powers(multiplier, 1 << max(10, int(len(words)).bit_length()))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=total[1:])
    return mix((total[size:] - total[:n]) * down[:n])


def inside(counts: np.ndarray, size: int) -> np.ndarray:
    """For each window start over the joined texts, whether the window ends in the same text."""
    total = int(counts.sum())
    n = total - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    ends = np.repeat(np.cumsum(counts), counts)
    return np.arange(size, total + 1) <= ends[:n]


def covered(starts: np.ndarray, sizes: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``sizes`` words that begins at one of ``starts``."""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + sizes, -1)
    return np.cumsum(edges[:-1]) > 0


def per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of word values over each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
