"""Counting a subword tokenizer's tokens without producing ids.

No piece of the vocabulary spans the start of a run of spaces or a line break,
so the tokenizer treats each pre-token (spaces and the characters up to the
next space or line break) by itself. Each distinct pre-token is therefore
encoded once for the whole corpus. Its number of pieces is joined to its
occurrences in each document, and the numbers are summed.

Most occurrences come from few pre-tokens. The most frequent ones, a fixed
number, go to every task as a lookup table; the others take an ordinary join,
so only they are shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from quotapace.llm.words import raw_texts, slices
from quotapace.session import stored

SPACE = "▁"
#: Frequent pre-tokens sent to every task; about 8 MB, whatever the corpus holds.
FREQUENT = 1 << 19


def read_model(content: bytes) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer, refused if its pieces don't respect pre-token borders."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    for k in range(model.get_piece_size()):
        if re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", model.id_to_piece(k), re.DOTALL):
            raise ValueError(f"piece {k} spans two pre-tokens, so they can't be counted apart")
    return model


PRE_TOKEN = re.compile(rb" *[^ \n]+| +|\n")


def pre_tokens(text: bytes) -> list[bytes]:
    """The text cut before each run of spaces and around each line break.

    The tokenizer puts a space before any text and reads its own space sign as
    a space.
    """
    return PRE_TOKEN.findall(b" " + text.replace(SPACE.encode(), b" ")) if text else []


def count_tokens(docs: DataFrame, model_path: str, frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs`` (doc_id, text, ...).

    Counts are those of the tokenizer's own ``encode`` of the whole text. Null
    and empty texts have none. Rows that repeat a doc_id must be copies. Other
    columns are ignored. ``model_path`` is a file of the machine that submits
    the job; its content goes to the executors.
    """
    context = docs.sparkSession.sparkContext
    with open(model_path, "rb") as file:
        content = file.read()
    line_break = read_model(content).encode("\n\n")[2:]

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            # What occurs once here isn't frequent; it takes the join.
            often = sorted(item for item in seen.items() if item[1] > 1)
            seen.clear()
            return pa.record_batch([pa.array([piece for piece, _ in often], pa.binary()).cast(pa.string()),
                                    pa.array([n for _, n in often], pa.int64())], ["piece", "times"])

        for part in slices(batches):
            for text in raw_texts(part.column("text")):
                seen.update(pre_tokens(text))
            if len(seen) > 1 << 19:
                yield flush()
        yield flush()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        # A line break in front keeps the added space apart from the pre-token.
        base = len(model.encode("\n"))
        for batch in batches:
            texts = ["\n" + piece for piece in batch.column("piece").to_pylist()]
            sizes = [len(ids) - base for ids in model.encode(texts, num_threads=1)] if texts else []
            yield pa.record_batch([batch.column("piece"), pa.array(sizes, pa.int64())], ["piece", "size"])

    texts = docs.select("doc_id", "text")
    top = (texts.mapInArrow(tally, "piece string, times bigint").groupBy("piece").agg(F.sum("times").alias("times"))
           .orderBy(F.desc("times"), "piece").limit(frequent).select("piece")
           .mapInArrow(encode, "piece string, size bigint").toArrow())
    known = context.broadcast(dict(zip(top.column("piece").cast(pa.binary()).to_pylist(), top.column("size").to_pylist()))
                              | {b"\n": len(line_break)})
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = known.value.get
        for part in slices(batches):
            lengths, totals, rest = [], [], []
            for text in raw_texts(part.column("text")):
                pieces = pre_tokens(text)
                found = [lookup(piece) for piece in pieces]
                lengths.append(len(text))
                totals.append(sum(filter(None, found)))
                # No other pre-token holds a line break, so it can separate them.
                rest.append(b"\n".join(piece for piece, size in zip(pieces, found) if size is None) or None)
            yield pa.record_batch([part.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()),
                                   pa.array(rest, pa.binary()).cast(pa.string())],
                                  ["doc_id", "n_bytes", "n_frequent", "rare"])

    measured = stored(texts.mapInArrow(measure, f"doc_id {kind}, n_bytes bigint, n_frequent bigint, rare string"))
    with_rare = measured.where("rare IS NOT NULL").select(F.col("doc_id").alias("rare_id"), "rare")
    pieces = with_rare.select("rare_id", F.explode(F.split("rare", "\n")).alias("piece"))
    sizes = pieces.select("piece").distinct().mapInArrow(encode, "piece string, size bigint")
    summed = pieces.join(sizes, "piece").groupBy("rare_id").agg(F.sum("size").alias("n_rare"))
    copies = with_rare.groupBy(F.col("rare_id").alias("copied_id")).agg(F.count("*").alias("copies"))
    rare = (summed.join(copies, F.col("rare_id").eqNullSafe(F.col("copied_id")))
            .select("rare_id", (F.col("n_rare") / F.col("copies")).cast("bigint").alias("n_rare")))
    return (measured.join(rare, F.col("doc_id").eqNullSafe(F.col("rare_id")), "left")
            .select("doc_id", "n_bytes", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_tokens")))
