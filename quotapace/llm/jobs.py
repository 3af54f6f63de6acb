"""The operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and reads whole tables. Texts that an
operator returns are given as digests, so that results stay small and easy to
compare.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotapace.llm.decontaminate import find_benchmark_passages
from quotapace.llm.lines import LineIndex, drop_repeated_lines
from quotapace.llm.mixing import mix_sources
from quotapace.llm.neighbours import MultiIndex, nearest, whole_vectors
from quotapace.llm.passages import remove_repeated_passages
from quotapace.llm.quality import resample
from quotapace.llm.secrets import KINDS, find_secrets, looks_live
from quotapace.llm.simhash import near_duplicates
from quotapace.llm.tables import read_table
from quotapace.llm.tokens import count_tokens
from quotapace.llm.urls import judge_urls
from quotapace.llm.vectors import top_products

#: Host, path and verdict of the listed sites.
SITES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Weights that the sources take in turn.
SOURCE_WEIGHTS = [3, 1, 2]
CONTEXT_TOKENS = 4096
#: Labelled documents that quality is learnt from; their ids are sent to every task.
MOST_LABELS = 200_000
#: Steps in which documents enter a new line index; each looks up the lines of those before.
LINE_BATCHES = 2


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best other vectors, by integer inner product, for every 50th vector."""
    whole = F.expr("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))")
    vectors = (read_table(spark, data_dir, "embeddings").where(whole)
               .select("vec_id", F.expr("transform(embedding, x -> floor(256 * CAST(x AS DOUBLE)))").alias("vector")))
    return top_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def nearest_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other vectors found, by cosine, for every 50th vector."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest(MultiIndex.of(vectors), vectors.where("vec_id % 50 = 0"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the component of near copies it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def judged_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Resample ``docs`` towards those labelled good and not toxic, as many as resemble these more than the others.

    At most ``MOST_LABELS`` labelled documents, chosen by a hash of their ids,
    serve as examples; all documents are raw text and all are judged.
    """
    clean = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = (labels.select("doc_id", clean.alias("clean")).dropna().groupBy("doc_id").agg(F.min("clean").alias("clean"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELS))
    known = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    return resample(docs, known.where("clean"), unwanted=known.where("NOT clean"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance for the labelled target text, and whether the sample keeps it."""
    return judged_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in 10-word passages of benchmark items, and of which items."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.stop - s.start)")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read_table(spark, data_dir, "documents"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the listed site that decides it."""
    return judge_urls(read_table(spark, data_dir, "pages"),
                      spark.createDataFrame(SITES, "host string, path string, verdict string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in 35-word passages that occur again, and what is left."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"), length=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``drop_repeated_lines`` for documents that form an index of their own, added in ``LINE_BATCHES`` steps."""
    lines = docs.selectExpr("coalesce(sum(length(text) - length(replace(text, '\\n', '')) + 1), 0) AS n").first().n
    index, found = LineIndex.empty(docs.sparkSession, lines), []
    for batch in range(LINE_BATCHES):
        index, repeated = index.add(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(LINE_BATCHES)) == batch))
        found.append(repeated)
    # A later batch may bring a smaller doc_id, which then owns the line.
    owners = (reduce(DataFrame.union, found).groupBy("low", "high")
              .agg(F.min("owner").alias("owner"), F.max("holders").alias("holders")))
    return drop_repeated_lines(docs, index, owners)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because another one holds them first, and what is left."""
    left = without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, passes=2, total=1.5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: how many of each kind, where, and how many look live."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    base = [name for name, *_ in KINDS[:-1]]

    def listed(secrets: str) -> str:
        return f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"

    return found.select(
        "doc_id", *[F.expr(f"CAST(size(filter(secrets, s -> s.kind = '{name}')) AS BIGINT)").alias(f"n_{name}") for name in base],
        F.sha2(F.expr(listed(f"filter(secrets, s -> s.kind <> '{KINDS[-1][0]}')")), 256).alias("base_sha256"),
        F.expr(listed("secrets")).alias("spans"),
        F.expr(f"CAST(size(filter(secrets, s -> {looks_live('s.')})) AS BIGINT)").alias("n_live"))
