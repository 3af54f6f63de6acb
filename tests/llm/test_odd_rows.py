"""Empty tables, nulls, repeated rows, clashing column names, and taking documents out of the line index."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from quotapace.llm import graph, lines, mixing, simhash, vectors
from quotapace.llm.decontaminate import find_benchmark_passages
from quotapace.llm.lines import CuckooFilter, LineIndex, drop_repeated_lines, line_hashes
from quotapace.llm.mixing import mix_sources
from quotapace.llm.passages import remove_repeated_passages
from quotapace.llm.quality import kth_highest, resample
from quotapace.llm.secrets import find_secrets
from quotapace.llm.simhash import link_long_run, linked, near_duplicates
from quotapace.llm.tokens import count_tokens
from quotapace.llm.urls import judge_urls

#: Columns that the operators use inside, to show that other columns can't disturb them.
DOCS = ("doc_id long, text string, lang string, source string, n_chars long, size long, gone string, chunk int, "
        "fingerprint string, owner string, hits int, piece string, target double, n_lines string")
REST = (0, 9, "x", 1, "x", "x", 1, "x", 1.0, "x")
LONG = "one two three four five six seven eight nine ten eleven twelve"


def docs_of(spark, *rows):
    return spark.createDataFrame([(i, text, "en", source, *REST) for i, text, source in rows], DOCS)


def operators(spark):
    items = spark.createDataFrame([("b1", LONG), (None, "one two"), ("b3", None)], "item_id string, text string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def lines(docs):
        return drop_repeated_lines(docs, *LineIndex.empty(spark).add(docs))

    return {
        "near duplicates": near_duplicates,
        "quality": lambda docs: resample(docs, docs.where("doc_id = 1"), 0.5),
        "benchmark": lambda docs: find_benchmark_passages(docs, items),
        "tokens": lambda docs: count_tokens(docs, model, frequent=2),
        "passages": lambda docs: remove_repeated_passages(docs, 5),
        "lines": lines,
        "mix": lambda docs: mix_sources(docs, [3, 1, 2]),
        "secrets": find_secrets,
    }


NAMES = ["near duplicates", "quality", "benchmark", "tokens", "passages", "lines", "mix", "secrets"]


@pytest.mark.parametrize("name", NAMES)
def test_every_row_gets_a_result(spark, name):
    rows = [(1, LONG, "a"), (2, LONG, None), (3, None, "a"), (4, "", "b"), (5, " \n\t", "b"), (None, "no id", "a"),
            (6, "word " * 50_000, "a"), (7, "ß　ſ\x00", "a"), (7, "ß　ſ\x00", "a")]
    out = operators(spark)[name](docs_of(spark, *rows)).collect()
    assert sorted(str(r.doc_id) for r in out) == sorted(str(i) for i, *_ in rows)


@pytest.mark.parametrize("name", NAMES)
def test_empty_table(spark, name):
    assert operators(spark)[name](docs_of(spark)).collect() == []


def test_pages_and_vectors_may_be_empty(spark):
    pages = spark.createDataFrame([(1, None), (1, None), (None, "http://A.com/x")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in judge_urls(pages, none).collect()} == {"allow"}
    assert judge_urls(pages, none).count() == 3
    assert judge_urls(pages.where("false"), none).count() == 0
    rows = spark.createDataFrame([(1, [1, 2]), (2, [3]), (2, [3]), (3, None), (4, [None])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vectors.top_products(rows, rows).orderBy("query_id").collect()] == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert vectors.top_products(rows.where("false"), rows).count() == 0


def test_a_text_full_of_secrets_takes_linear_time(spark):
    """100,000 made-up keys in one text, which a copy of the list at every match would take minutes for."""
    text = " ".join(f"é{n:016x}" for n in range(100_000))
    found = find_secrets(docs_of(spark, (1, text, "a"))).selectExpr("size(secrets) AS n", "secrets[99999].start AS start").first()
    assert tuple(found) == (100_000, 99_999 * 18 + 1)


def test_a_key_in_many_documents_is_an_example(spark):
    """The tokens are made up. All documents have one source."""
    copied, own = "Copied0Token0In0Many0Documents", "Live0Token0In0One0Document00"
    docs = docs_of(spark, *[(n, copied if n else f"{copied} {own}", "a") for n in range(30)])
    assert [len(r.secrets) for r in find_secrets(docs).orderBy("doc_id").collect()] == [1] + [0] * 29


def test_removed_documents_give_their_lines_back(spark):
    text = "a line long enough"
    docs = docs_of(spark, (1, text, "a"), (2, f"{text}\nand one of its own", "a"))
    index, repeated = LineIndex.empty(spark).add(docs)
    assert [r.owner for r in repeated.collect()] == [1]
    more = docs_of(spark, (3, text.upper(), "a"))
    _, repeated = index.add(more)
    assert [r.owner for r in repeated.collect()] == [1]
    without = index.remove(docs.where("doc_id = 1"))
    later, repeated = without.add(more)
    assert [r.owner for r in repeated.collect()] == [2]
    _, repeated = later.remove(docs).remove(more).add(docs.where("doc_id = 2"))
    assert repeated.collect() == []


def lines_with_one_tag(shards: int) -> tuple[str, str]:
    """Two lines of one shard that the smallest filter can't tell apart."""
    lines = [f"a line of its own, number {n}" for n in range(20_000)]
    hashes = np.frombuffer(b"".join(line_hashes(line.encode(), 10)[1][0] for line in lines), np.int64).reshape(-1, 2)
    tags, first, second = CuckooFilter(np.zeros((16, 4), np.uint16)).places(hashes[:, 0].copy())
    seen = {}
    for line, *place in zip(lines, tags, np.minimum(first, second), hashes[:, 1] % shards):
        if tuple(place) in seen:
            return seen[tuple(place)], line
        seen[tuple(place)] = line
    raise AssertionError("no such lines")


@pytest.mark.parametrize("removed, others", [(1, 0), (2, 0), (1, 1000), (2, 1000)])
def test_lines_that_share_a_tag_are_removed_apart(spark, removed, others):
    """The second line looks known to the filter; many others in its batch make a second filter necessary."""
    index = LineIndex.empty(spark)
    texts = dict(enumerate(lines_with_one_tag(index.shards), 1))
    index, _ = index.add(docs_of(spark, (1, texts[1], "a")))
    more = "\n".join([texts[2], *(f"one of many other lines, {n}" for n in range(others))])
    index, repeated = index.add(docs_of(spark, (2, more, "a")))
    assert repeated.collect() == []
    index = index.remove(spark.createDataFrame([(removed,)], "doc_id long"))
    _, repeated = index.add(docs_of(spark, (3, texts[3 - removed], "a")))
    assert [r.owner for r in repeated.collect()] == [3 - removed]


def test_full_filter_turns_lines_away_at_once(monkeypatch):
    hashes = np.random.default_rng(2).integers(-2**63, 2**63 - 1, 64_000)
    known, moves, other = CuckooFilter.holding(hashes[:32_000]), [], CuckooFilter.other
    monkeypatch.setattr(CuckooFilter, "other", lambda *a: (moves.append(1), other(*a))[1])
    assert not known.add(hashes[32_000:]) and len(moves) < 5
    both = CuckooFilter.holding(hashes[:32_000]).with_more(hashes[32_000:])
    assert len(both) == 2 and (both[0].has(hashes) | both[1].has(hashes)).all()



def test_cuckoo_filter_keeps_and_forgets():
    hashes = np.random.default_rng(1).integers(0, 1 << 62, 100_000)
    known = CuckooFilter.holding(hashes[:50_000])
    assert known.has(hashes[:50_000]).all()
    assert known.has(hashes[50_000:]).mean() < 0.001
    known.remove(hashes[:1000])
    assert known.has(hashes[1000:50_000]).all() and known.has(hashes[:1000]).mean() < 0.01


def bits_set(random, rows: int, width: int, times: int) -> np.ndarray:
    """Fingerprints with up to ``times`` of the lowest ``width`` bits set."""
    return np.bitwise_or.reduce(np.uint64(1) << random.integers(0, width, (rows, times), dtype=np.uint64), axis=1)


@pytest.mark.parametrize("rows, width, times", [(200, 40, 4), (900, 40, 4), (1500, 43, 30), (900, 12, 6), (600, 4, 2), (300, 1, 1)])
def test_long_bucket_is_linked_like_all_pairs(rows, width, times):
    random = np.random.default_rng(3)
    prints = bits_set(random, rows, width, times)
    # A few rows more lie just within or just beyond reach of others.
    prints = np.concatenate([prints, prints[:90] ^ bits_set(random, 90, width, 5)])

    def groups(pairs):
        label = np.arange(len(prints))
        for a, b in pairs:
            label[label == label[a]] = label[b]
        return [tuple(label == own) for own in label]

    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    left, right = link_long_run(prints, 4)
    assert len(left) < len(prints)
    assert groups(zip(left, right)) == groups(near)


def test_distant_fingerprints_in_one_bucket_are_rarely_compared(monkeypatch):
    compared = []

    def counted(prints, table, left, right, max_distance):
        compared.append(len(left))
        return linked(prints, table, left, right, max_distance)

    monkeypatch.setattr(simhash, "linked", counted)
    prints = np.random.default_rng(5).integers(0, 1 << 43, 20_000, dtype=np.uint64)
    link_long_run(prints, 4)
    assert sum(compared) < 100 * len(prints)


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    assert {tuple(r) for r in graph.components(links).collect()} == {(i, 0) for i in range(201)}


def test_components_of_links_that_differ_by_run(spark):
    """Groups of five, each linked from a member that every computation chooses anew."""
    def stars(batches):
        for batch in batches:
            first = batch.column("id").to_numpy() * 5
            centre = first + np.random.default_rng().integers(0, 5, len(first))
            yield pa.record_batch([np.repeat(centre, 5), (first[:, None] + np.arange(5)).ravel()], ["a", "b"])

    found = graph.components(spark.range(500).mapInArrow(stars, "a bigint, b bigint")).collect()
    assert {tuple(r) for r in found} == {(i, i // 5 * 5) for i in range(2500)}


def test_kth_highest_is_exact(spark):
    values = [0.1, 5.0, 5.0, -3.0, 1e9, 5.0000001]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [kth_highest(df, "v", k) for k in (1, 2, 3, 4, 5)] == sorted(values, reverse=True)[:5]


def test_pipeline_keeps_the_columns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    columns, count = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/odd").checkpoint()
        assert docs.columns == columns
        assert docs.count() <= count
        count = docs.count()
    mix = corpus_pipeline.mix(spark, docs, f"{data_root}/odd")
    assert set(mix.columns) == {*columns, "pass"} and mix.count() > 0


def test_mix_takes_whole_texts(spark, data_root):
    docs = docs_of(spark, *[(i, f"{i} " + "word " * (50 + i * 37 % 400), "abc"[i % 3]) for i in range(300)])
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = corpus_pipeline.mix(spark, docs, data_root).collect()
    assert all(r.text == texts[r.doc_id] for r in rows)
    assert len({(r.doc_id, r["pass"]) for r in rows}) == len(rows)
    targets = {r.doc_id: r.target for r in mix_sources(docs, [3, 1, 2], passes=2, total=1.5).collect()}
    for first, source in enumerate("abc"):
        words = sum(len(r.text.split()) for r in rows if r.source == source)
        assert abs(words - targets[first]) <= 450


@pytest.mark.parametrize("whole", [False, True])
def test_shards_ranked_in_groups_meet_the_targets(spark, monkeypatch, whole):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1000)
    monkeypatch.setattr(mixing, "SHARDS_TOGETHER", 8)
    docs = docs_of(spark, *[(i, "word " * (20 + i * 37 % 100), None if i % 7 == 0 else "ab"[i % 2]) for i in range(1500)])
    rows = mix_sources(docs, [3, 1, 2], passes=2, total=1.5, whole=whole).collect()
    assert len(rows) == 1500 and all(0 <= r.taken <= 2 * r.size for r in rows)
    shards = max(r.source_size for r in rows) // 1000
    assert shards > 4 * 8
    for target in {r.target for r in rows}:
        taken = sum(r.taken for r in rows if r.target == target)
        assert abs(taken - target) <= (60 * (shards // 8 + 1) if whole else 2 * 32 * 8)


def test_line_index_lasts(spark, tmp_path):
    """A saved index takes documents in and out as if it had never been closed."""
    shared = "a line that several documents hold"
    index, _ = LineIndex.empty(spark).add(docs_of(spark, (1, shared, "a"), (2, shared, "a")))
    index.save(f"{tmp_path}/first")
    without = LineIndex.open(spark, f"{tmp_path}/first").remove(docs_of(spark, (1, None, "a")))
    without.save(f"{tmp_path}/second")
    _, repeated = LineIndex.open(spark, f"{tmp_path}/second").add(docs_of(spark, (3, shared, "a"), (4, "of its own, this one", "a")))
    assert [(r.owner, r.holders) for r in repeated.collect()] == [(2, 2)]


@pytest.mark.parametrize("common_part", [1, 4, 10_000])
def test_common_lines_are_lost_like_others(spark, monkeypatch, common_part):
    """No line, one line, or every line counts as common."""
    monkeypatch.setattr(lines, "COMMON_PART", common_part)
    docs = docs_of(spark, *[(i, f"everyone has this line\nshared by few: {i // 2}\nonly in number {i}", "a") for i in range(40)])
    left = drop_repeated_lines(docs, *LineIndex.empty(spark).add(docs))
    assert {r.doc_id: r.n_dropped for r in left.collect()} == {i: (i > 0) + i % 2 for i in range(40)}


def test_many_benchmark_passages_in_one_text(spark):
    items = spark.createDataFrame([("b1", LONG), ("b2", "seven eight")], "item_id string, text string")
    found = find_benchmark_passages(docs_of(spark, (1, f"{LONG} apart " * 50_000, "a")), items, window=10).first()
    assert [(s.start, s.stop) for s in found.spans] == [(13 * i, 13 * i + 12) for i in range(50_000)]
    assert found.item_ids == ["b1", "b2"]
