"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last one gives the finished mix. ``run`` applies
them to the documents of a data folder and keeps each result in the shared
checkpoint folder. Rows without doc_id pass the filters, since no decision can
name them, and don't enter the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotapace.llm import jobs
from quotapace.llm.decontaminate import find_benchmark_passages
from quotapace.llm.mixing import mix_sources
from quotapace.llm.simhash import near_duplicates
from quotapace.llm.tables import read_table
from quotapace.session import fresh_work_path


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``dropped``; its columns can't clash."""
    return docs.join(dropped.select(F.struct("doc_id").alias("dropped")),
                     docs["doc_id"] == F.col("dropped.doc_id"), "left_anti")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that least resemble those labelled good."""
    judged = jobs.judged_quality(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, judged.where(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that several documents share only in the first of them."""
    return (jobs.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    marked = near_duplicates(docs, shingle_words=4, max_distance=4)
    return _without(docs, marked.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of a benchmark item."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where(F.size("spans") > 0))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix itself: a row for each pass over a document, with the column ``pass``; texts stay whole."""
    taken = (mix_sources(docs, jobs.SOURCE_WEIGHTS, passes=2, total=1.5, whole=True).where("taken > 0")
             .dropDuplicates(["doc_id"]).select(F.struct("doc_id", "size", "taken").alias("share")))
    rows = (docs.select(F.struct(*docs.columns).alias("doc")).join(taken, F.col("doc.doc_id") == F.col("share.doc_id"))
            .withColumn("pass", F.explode(F.expr("sequence(1, CAST(share.taken DIV share.size AS INT))"))))
    return rows.select(*[F.col("doc")[name].alias(name) for name in docs.columns if name != "pass"], "pass")


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix made from the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_work_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
