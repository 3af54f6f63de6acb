"""Each job against a plain computation over whole tables, odd rows included."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
import sentencepiece

from quotapace.llm import jobs
from quotapace.llm.lines import LineIndex, drop_repeated_lines
from tests.llm import plain


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def texts(spark, folder, table="documents", key="doc_id"):
    return [tuple(row) for row in spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect()]


def by_id(df, *columns):
    rows = df.collect()
    found = {row[0]: tuple(row[name] for name in columns) for row in rows}
    assert len(found) == len(rows)
    return found


def test_nearest_vectors(spark, folder):
    vectors = {}
    for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        own = row.embedding
        if own is not None and all(x is not None and math.isfinite(x) for x in own):
            vectors[row.vec_id] = [math.floor(256 * x) for x in own]
    found = {tuple(row) for row in jobs.nearest_vectors(spark, folder).collect()}
    assert found == plain.top_products(vectors, [i for i in vectors if i % 50 == 0], 5)


def test_near_duplicate_documents(spark, folder):
    found = by_id(jobs.near_duplicate_documents(spark, folder), "fingerprint", "component_id")
    assert found == plain.near_duplicates(texts(spark, folder))


def test_benchmark_hits(spark, folder):
    found = by_id(jobs.benchmark_hits(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found == plain.benchmark_hits(texts(spark, folder), texts(spark, folder, "benchmark", "item_id"))
    assert any(row[-1] for row in found.values())


def test_token_counts(spark, folder):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = {}
    for doc, text in texts(spark, folder):
        n = len(model.encode(text or ""))
        expected[doc] = (len((text or "").encode()), n, n > 4096)
    assert by_id(jobs.token_counts(spark, folder), "n_bytes", "n_tokens", "over_limit") == expected


def test_page_verdicts(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    found = sorted(map(tuple, jobs.page_verdicts(spark, folder).collect()), key=str)
    assert found == sorted(((row.page_id, *plain.url_verdict(row.url, jobs.SITES)) for row in pages), key=str)


def test_repeated_passages(spark, folder):
    found = by_id(jobs.repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256")
    assert found == plain.repeated_passages(texts(spark, folder), 35)
    assert any(row[1] for row in found.values())


def test_repeated_lines(spark, folder):
    found = by_id(jobs.repeated_lines(spark, folder), "n_lines", "n_dropped", "kept_sha256")
    assert found == plain.repeated_lines(texts(spark, folder))


def test_lines_repeated_across_batches(spark, data_root, monkeypatch):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    once = drop_repeated_lines(docs, *LineIndex.empty(spark).add(docs)).collect()
    add, sizes = LineIndex.add, []
    monkeypatch.setattr(LineIndex, "add", lambda index, batch: sizes.append(batch.count()) or add(index, batch))
    assert sorted(jobs.without_repeated_lines(docs).collect()) == sorted(once)
    assert len(sizes) > 1 and all(sizes) and sum(sizes) == len(once)


def test_source_mix(spark, folder):
    rows = jobs.source_mix(spark, folder).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, jobs.source_mix(spark, folder).collect()))
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        source = docs[row.doc_id].source
        assert row.size == len(plain.WORD.findall(docs[row.doc_id].text or ""))
        assert 0 <= row.taken <= 2 * row.size
        sizes[source] += row.size
        taken[source] += row.taken
    targets = plain.targets(sizes, [3, 1, 2], 2, 1.5)
    for row in rows:
        source = docs[row.doc_id].source
        assert (row.source_size, row.target) == (sizes[source], pytest.approx(targets[source]))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 2 * 32 + 1


def test_secret_spans(spark, folder):
    found = by_id(jobs.secret_spans(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256")
    assert found == {doc: plain.secrets(text) for doc, text in texts(spark, folder)}


@pytest.mark.parametrize("copied, clean, toxic", [
    (None, 0.95, 0.2), ("quality = 1 AND toxic = 0", 0.88, 0.25), ("quality = 0", 0.95, 0.35)])
def test_quality_sample_keeps_the_good_and_drops_the_rest(spark, data_root, copied, clean, toxic):
    """Labels of every second document are withheld from the models and held against the sample.

    It has to hold as well if a third of the corpus are unlabelled copies of one kind of document.
    """
    from pyspark.sql import functions as F

    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    part = F.pmod(F.hash("doc_id"), F.lit(2))
    if copied:
        more = docs.join(labels.where(part == 1).where(copied).select("doc_id"), "doc_id").select(docs.columns)
        times = round(docs.count() / 2 / more.count())
        copies = more.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(times))))
        docs = docs.union(copies.withColumn("doc_id", -(F.col("doc_id") * 100 + F.col("n"))).select(docs.columns))
    judged = jobs.judged_quality(docs, labels.where(part == 0))
    held = judged.join(labels.where(part == 1), "doc_id").groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")))
    kept = {(quality, toxic): share for quality, toxic, share in held.collect()}
    assert kept[1, 0] > clean
    assert kept[1, 1] < toxic
    assert kept[0, 0] < 0.05
