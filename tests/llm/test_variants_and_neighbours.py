"""Spelling variants, hard negatives and nearest neighbours against plain computations, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from quotapace.llm import jobs, spelling
from quotapace.llm.neighbours import MultiIndex, nearest, nearest_cells, whole_vectors
from quotapace.llm.negatives import Packed, fixed_point, hard_negatives
from tests.llm import plain


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[i + (len(a) == len(b)):] == long[i + 1:]


def variants(texts: list, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> set:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(plain.CAPITALS)))
    words = {w: n for w, n in counts.items() if n >= least_count and len(w) >= least_letters}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= ratio * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def misspelt_texts() -> list:
    """Made-up words, copied with letters lost, added and changed, over and over."""
    pick = random.Random(5)
    letters = "abcdeéz"
    words = ["".join(pick.choice(letters) for _ in range(pick.randint(5, 9))) for _ in range(60)]
    texts = []
    for word in words:
        for n in (400, 30, 2):
            texts.append(" ".join([word] * n))
            i = pick.randrange(len(word))
            word = pick.choice([word[:i] + word[i + 1:], word[:i] + pick.choice(letters) + word[i:], word[:i] + "x" + word[i + 1:]])
    return texts


@pytest.mark.parametrize("part_words", [1 << 16, 20])
def test_spelling_variants(spark, monkeypatch, part_words):
    """Also with parts so small that every one is cut into a grid."""
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    monkeypatch.setattr(spelling, "SMALL_BRANCH", 16)
    texts = [*misspelt_texts(), None, "", "1234 --", "a" * 70_000, "a" * 70_001, "a" * 70_000, "a" * 70_001, "ÉCOLIERE École", "Écolière"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, word string")
    rows = spelling.spelling_variants(docs, least_letters=5).collect()
    assert len({r.word for r in rows}) == len(rows)
    expected = variants(texts, least_letters=5)
    assert set(map(tuple, rows)) == expected
    assert any(form != root for _, form, root, *_ in expected if form)


def test_no_words_no_variants(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.where("false")).collect() == []


def mined(rows: list, positives: int = 5, wanted: int = 3) -> set:
    out = set()
    for anchor, label, vector in rows:
        if anchor % 50:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v in rows if i != anchor)
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [(s, j) for s, j, own in scores if own != label and 50 * -p <= 100 * -s <= 95 * -p][:wanted]
            out |= {(anchor, i, rank, j, -p, -s) for rank, (s, j) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hard_negatives(spark, data_root, folder):
    table = spark.read.parquet(os.path.join(data_root, folder, "embeddings.parquet"))
    rows = {r.vec_id: (r.vec_id, r.label, [math.floor(256 * x) for x in r.embedding]) for r in table.collect()
            if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    whole = fixed_point(table)
    found = hard_negatives(whole.where("vec_id % 50 = 0"), whole).collect()
    assert set(map(tuple, found)) == mined(list(rows.values())) and len(set(found)) == len(found) > 0


def test_packed_scores_are_exact():
    random_ = np.random.default_rng(2)
    for high in (3, 1 << 12, 1 << 29):
        rows, anchors = random_.integers(-high, high, (50, 7)), random_.integers(-high, high, (9, 7))
        packed = Packed(rows, int((anchors.max(axis=1) - np.minimum(anchors.min(axis=1), 0)).max()))
        assert all((packed.scores(anchor) == rows @ anchor).all() for anchor in anchors)


def test_odd_vectors_for_negatives(spark):
    rows = spark.createDataFrame(
        [(0, "a", [2, 2], 1), (1, "a", [2], 1), (1, "a", [2], 1), (2, "b", [1, 0], 1), (2, "b", [1, 0], 1), (3, "b", None, 1),
         (4, None, [1, 1], 1), (5, "c", [-9, 0], 1), (None, "a", [3, 3], 1)], "vec_id long, label string, vector array<long>, score int")
    found = hard_negatives(rows.where("vec_id = 0"), rows)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 4, 2)]
    assert hard_negatives(rows.where("false"), rows).count() == 0
    assert hard_negatives(rows, rows.where("false")).count() == 0


def test_nearest_finds_most_neighbours(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    known = {r.vec_id: np.array(r.vector) for r in whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).collect()}
    found = {}
    for r in jobs.nearest_directions(spark, folder).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    ids, hits = list(known), 0
    vectors = np.array(list(known.values()))
    for query, own in found.items():
        cosines = vectors @ known[query] / np.linalg.norm(vectors, axis=1) / np.linalg.norm(known[query])
        exact = dict(zip(ids, cosines))
        assert all(score == pytest.approx(exact[i], abs=1e-12) for i, score in own.items()) and len(own) == 5
        del exact[query]
        hits += len(set(sorted(exact, key=lambda i: (-exact[i], i))[:5]) & set(own))
    assert set(found) == {i for i in ids if i % 50 == 0}
    assert hits >= 0.9 * 5 * len(found)


def test_copies_and_odd_vectors(spark):
    """Many copies of one vector: those with the smallest ids are nearest."""
    rows = [(i, [0.1, 0.7, -0.3], 0) for i in range(300)] + [(400, [1.0, 0.0], 0), (401, None, 0), (402, [0.0], 0), (403, [float("nan")], 0),
                                                          (404, [1e300, 1e300], 0), (5, [0.1, 0.7, -0.3], 0)]
    table = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell int"))
    found = nearest(MultiIndex.of(table, k=3), table.where("vec_id IN (1, 250)"), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(1, 1, 0), (1, 2, 2), (1, 3, 3), (250, 1, 0), (250, 2, 1), (250, 3, 2)]
    empty = table.where("false")
    assert nearest(MultiIndex.of(empty), empty).count() == 0
    assert nearest(MultiIndex.of(empty), table).count() == 0
    assert nearest(MultiIndex.of(table.where("vec_id = 400")), table.where("vec_id = 400")).count() == 0


def test_cells_come_by_distance():
    first, second = np.random.default_rng(4).random((2, 9))
    sums = (first[:, None] + second).ravel()
    order = list(nearest_cells(first, second))
    assert sorted(order) == list(range(81)) and (np.diff(sums[order]) >= 0).all()
