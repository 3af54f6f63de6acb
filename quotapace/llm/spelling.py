"""Spelling variants grouped around the word that they are misspellings of.

Words are arranged in a frequency-vector trie: each level counts the letters of
one letter group, so a path from the root is the word's vector of counts. One
inserted, deleted or replaced letter raises at most one count by one and lowers
at most one. A depth-first search spends that budget, a surplus and a deficit of
one each, and the words of the leaves that it reaches are verified letter by
letter.

The top levels of the trie deal the words to tasks. A word visits its own part
and those that its budget can reach, and each pair is found from one side only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quotapace.session import stored

#: Letters of the Latin alphabets of Western Europe.
LATIN_WORD = r"[A-Za-zÀ-ÿ]+"
#: Letter groups: a letter's code point modulo this number.
GROUPS = 16
#: Words of one trie, and words that search it, at a time.
PART_WORDS = 1 << 16
#: Deepest level at which the trie is cut into parts.
DEEPEST_CUT = 6
#: Comparisons below which a branch is searched at once, and pairs verified at a time.
SMALL_BRANCH, PAIRS = 1 << 18, 1 << 18

PAIR = "word string, n bigint, near string, near_n bigint"


def count_words(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """(word, n): how often each run that ``pattern`` matches occurs in all texts, A-Z lower-cased."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("run"))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return runs.groupBy("run").count().groupBy(lower.alias("word")).agg(F.sum("count").alias("n"))


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word, filled up with zeros, and the lengths."""
    held = np.array(words, dtype=np.str_)
    width = max(1, held.dtype.itemsize // 4)
    return held.view(np.uint32).reshape(len(words), width), np.char.str_len(held)


def count_vectors(points: np.ndarray) -> np.ndarray:
    """Letters of each group in each word; counts over 255 read as 255, which never widens a difference."""
    counts = np.zeros((len(points), GROUPS), np.uint32)
    rows = np.arange(len(points))
    for column in points.T:
        on = column > 0
        counts[rows[on], column[on] % GROUPS] += 1
    return np.minimum(counts, 255).astype(np.uint8)


def steps_up(depth: int) -> np.ndarray:
    """Changes of the first ``depth`` counts within the budget, towards larger vectors only, and none at all."""
    steps = [np.zeros(depth, np.int16)]
    for i in range(depth):
        steps.append(np.eye(depth, dtype=np.int16)[i])
    for i, j in combinations(range(depth), 2):
        steps.append(np.eye(depth, dtype=np.int16)[i] - np.eye(depth, dtype=np.int16)[j])
    return np.array(steps)


class Words:
    """The words of one part with their vectors, and halves to compare before whole words."""

    def __init__(self, table: pa.Table):
        names = table.column("word").to_pylist()
        self.points, self.sizes = letters(names)
        self.vectors = count_vectors(self.points)
        self.names, self.n = np.array(names, dtype=object), table.column("n").to_numpy()

    def sort(self) -> None:
        """Lay the words out as a trie: those under one branch stand together."""
        order = np.lexsort(self.vectors.T[::-1])
        for name, value in vars(self).items():
            setattr(self, name, value[order])

    def ends(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first and the last ``size`` letters of each word as one number each."""
        at = np.arange(size)
        last = np.take_along_axis(self.points, self.sizes[:, None] - size + at, 1)
        shift = np.uint64(16) * at.astype(np.uint64)
        return tuple((part.astype(np.uint64) << shift).sum(axis=1, dtype=np.uint64) for part in (self.points[:, :size], last))


def one_edit_apart(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> np.ndarray:
    """Which of the word pairs differ by exactly one inserted, deleted or replaced letter."""
    sizes, others = a.sizes[i], b.sizes[j]
    width = int(max(sizes.max(initial=0), others.max(initial=0))) + 1
    left, right = (np.zeros((len(i), width + 1), np.uint32) for _ in range(2))
    left[:, :min(width, a.points.shape[1])] = a.points[i, :width]
    right[:, :min(width, b.points.shape[1])] = b.points[j, :width]
    unlike = left != right
    first, differ = unlike.argmax(axis=1)[:, None], unlike.any(axis=1)
    # After the first difference the longer word goes on one letter later, or both do.
    rest = np.arange(width) >= first
    left = np.take_along_axis(left, np.arange(width) + (rest & (sizes >= others)[:, None]), 1)
    right = np.take_along_axis(right, np.arange(width) + (rest & (others >= sizes)[:, None]), 1)
    return differ & (left == right).all(axis=1) & (abs(sizes - others) <= 1)


def near_pairs(visitors: Words, trie: Words, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (visitor, word of the trie) one edit apart; of two words in the same part, the smaller one visits."""
    half = int(min(4, visitors.sizes.min() // 2, trie.sizes.min() // 2))
    ends, own_ends = visitors.ends(half), trie.ends(half)
    everyone, none = np.arange(len(visitors.n)), np.zeros(len(visitors.n), bool)
    branches = [(0, 0, len(trie.n), everyone, none, none)]
    while branches:
        level, low, high, who, surplus, deficit = branches.pop()
        if level < GROUPS and (high - low) * len(who) > SMALL_BRANCH:
            own = visitors.vectors[who, level].astype(np.int16)
            counts, starts = np.unique(trie.vectors[low:high, level], return_index=True)
            for count, start, stop in zip(counts.astype(np.int16), low + starts, low + np.append(starts[1:], high - low)):
                more, less = own == count + 1, own == count - 1
                on = (own == count) | (more & ~surplus) | (less & ~deficit)
                if on.any():
                    branches.append((level + 1, start, stop, who[on], (surplus | more)[on], (deficit | less)[on]))
            continue
        step = max(1, PAIRS // (high - low))
        for at in range(0, len(who), step):
            part = who[at:at + step]
            # An edit leaves the first or the last letters alone.
            like = (ends[0][part, None] == own_ends[0][low:high]) | (ends[1][part, None] == own_ends[1][low:high])
            i, j = np.nonzero(like)
            i, j = part[i], low + j
            change = visitors.vectors[i].astype(np.int16) - trie.vectors[j]
            fits = (np.maximum(change, 0).sum(axis=1) <= 1) & (np.minimum(change, 0).sum(axis=1) >= -1)
            i, j, change = i[fits], j[fits], change[fits]
            once = change[:, :depth].any(axis=1) | (visitors.names[i] < trie.names[j])
            i, j = i[once], j[once]
            near = one_edit_apart(visitors, i, trie, j)
            yield i[near], j[near]


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (word, n) that differ by one letter, once, as (word, n, near, near_n).

    Words are distinct and not null. A part of the trie that holds more than
    ``PART_WORDS`` words, or is visited by more, is cut into a grid of such
    parts, so no task gets more at a time.
    """
    def add_vectors(batches):
        for batch in batches:
            vectors = count_vectors(letters(batch.column("word").to_pylist())[0])
            yield batch.append_column("vector", pa.array([v.tobytes() for v in vectors], pa.binary()))

    placed = stored(words.select("word", "n").mapInArrow(add_vectors, "word string, n bigint, vector binary"))
    cuts = (placed.select(F.posexplode(F.expr(f"transform(sequence(1, {DEEPEST_CUT}), d -> substring(vector, 1, d))"))
                          .alias("level", "part"))
            .groupBy("level", "part").count().groupBy("level").agg(F.max("count").alias("most")))
    fine = cuts.where(F.col("most") <= PART_WORDS).agg(F.min("level")).first()[0]
    depth = DEEPEST_CUT if fine is None else fine + 1
    steps = steps_up(depth)

    def visit(batches):
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.uint8).reshape(-1, GROUPS)
            for step in steps:
                reached = vectors[:, :depth] + step
                can = ((reached >= 0) & (reached <= 255)).all(axis=1)
                parts = [part.tobytes() for part in reached[can].astype(np.uint8)]
                yield pa.record_batch([pa.array(parts, pa.binary()), *(batch.filter(pa.array(can)).column(c) for c in ("word", "n"))],
                                      ["part", "word", "n"])

    members = placed.select(F.substring("vector", 1, depth).alias("part"), "word", "n")
    visits = placed.mapInArrow(visit, "part binary, word string, n bigint")
    # Only parts that are cut are listed: at most one for every PART_WORDS visits, so the list can be sent to all tasks.
    size = F.ceil(F.count("*") / PART_WORDS)
    cut = F.broadcast(visits.groupBy("part").agg(size.alias("columns"))
                      .join(members.groupBy("part").agg(size.alias("rows")), "part").where("rows > 1 OR columns > 1"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one line of its part's grid, and there in every cell."""
        one = F.lit(1).cast("bigint")
        return (rows.join(cut, "part", "left").withColumn(own, F.pmod(F.xxhash64("word"), F.coalesce(own, one)))
                .withColumn(other, F.explode(F.sequence(one - 1, F.coalesce(other, one) - 1))))

    def search(key, visiting: pa.Table, held: pa.Table) -> pa.Table:
        found = [[], [], [], []]
        if len(visiting) and len(held):
            visitors, trie = Words(visiting), Words(held)
            trie.sort()
            for i, j in near_pairs(visitors, trie, depth):
                for out, values in zip(found, (visitors.names[i], visitors.n[i], trie.names[j], trie.n[j])):
                    out.extend(values)
        return pa.table([pa.array(found[0], pa.string()), pa.array(found[1], pa.int64()),
                         pa.array(found[2], pa.string()), pa.array(found[3], pa.int64())], ["word", "n", "near", "near_n"])

    cell = ["part", "rows", "columns"]
    return (dealt(visits, "columns", "rows").groupBy(*cell)
            .cogroup(dealt(members, "rows", "columns").groupBy(*cell)).applyInArrow(search, PAIR))


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10,
                      pattern: str = LATIN_WORD) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of all texts.

    A word counts from ``least_letters`` letters (2 at least) and ``least_count`` occurrences
    (n). Of the n_near words one letter away, the most frequent one is its form,
    if that is at least ``ratio`` (over 1) times as frequent; ties go to the smaller word.
    Else form and form_n are null. root follows the forms to the last one and is
    the word itself if it has none. Null and empty texts have no words, repeated
    rows count again, and other columns are ignored.
    """
    if least_letters < 2 or ratio <= 1:
        raise ValueError("words need at least two letters, and forms must be more frequent than their variants")
    words = stored(count_words(docs, pattern).where((F.col("n") >= least_count) & (F.length("word") >= least_letters)))
    pairs = stored(near_words(words))
    both = pairs.union(pairs.select("near", "near_n", "word", "n"))
    best = (both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n")))
    judged = stored(words.join(best, "word", "left").withColumn("has", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False)))
                    .select("word", F.when(F.col("has"), F.col("form")).alias("form"), "n",
                            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
                            F.when(F.col("has"), F.col("form_n")).alias("form_n")))
    return judged.join(last_forms(judged), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(judged: DataFrame) -> DataFrame:
    """(word, root) of the words that have a form; every step doubles how far the forms are followed."""
    roots = stored(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("at"), F.col("root").alias("beyond"))
        moved = stored(roots.join(onward, F.col("root") == F.col("at"), "left")
                       .select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
