"""Judging page URLs by a list of canonical URL prefixes.

A listed entry is a host with a path, such as ``example.com/en/``; it covers
the host and its subdomains, and every path that begins with the listed one.
Each page URL is taken apart into the canonical forms that could be listed.
These pass a blocked Bloom filter of the list, in which one key touches one
256-bit block. Possible hits then meet the list in an exact hash join, which
removes the false positives.

The filter's size has an upper limit, so it can be broadcast however long the
list is; a longer list only makes more possible hits. Everything is built from
Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

#: The filter has at most this many blocks of 32 bytes, 8 MB.
MOST_BLOCKS = 1 << 18
KEYS_PER_BLOCK = 16
WORDS = range(4)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path of a URL; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bit(key: str, word: int) -> str:
    """One of the 64 bits of a word of the block, from hash bits that don't choose the block."""
    return f"shiftleft(1L, CAST(shiftrightunsigned(xxhash64({key}), {40 + 6 * word}) & 63 AS INT))"


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """(block, word0 ... word3) of the column ``key``."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(
        *[F.expr(f"bit_or({_bit('key', w)})").alias(f"word{w}") for w in WORDS])


def judge_urls(pages: DataFrame, listed: DataFrame, unlisted: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id, url, ...).

    ``listed`` has host, path and verdict. The longest fitting entry decides,
    the one with the longer host if two are equally long; ``rule`` is its host
    and path. A URL that none fits has a null rule and the verdict
    ``unlisted``. A null URL, or one without ``://``, has an empty host and
    path and fits nothing. Entries with a null in them are ignored; of entries
    listed twice the alphabetically last verdict holds. Repeated rows stay.
    Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = (listed.select("host", "path", "verdict").dropna().groupBy("host", "path")
              .agg(F.max("verdict").alias("verdict")).withColumn("key", F.concat("host", "path")))
    # Lengths of listed paths; no more than the longest URL has characters.
    lengths = [row.n for row in listed.select(F.length("path").alias("n")).distinct().collect()]
    blocks = min(MOST_BLOCKS, 1 + listed.count() // KEYS_PER_BLOCK)

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    prefixes = F.transform(F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"),
                                    lambda n: n <= F.length("path")), lambda n: F.substring("path", 1, n))
    forms = (split.where("host <> ''").distinct()
             .select("page_id", "host", "path", F.explode(suffixes).alias("suffix"))
             .select("page_id", "host", "path", "suffix", F.explode(prefixes).alias("prefix"))
             .withColumn("form", F.concat("suffix", "prefix")))
    filtered = F.broadcast(bloom_filter(listed, blocks))
    set_bits = " AND ".join(f"word{w} & {_bit('form', w)} <> 0" for w in WORDS)
    possible = forms.join(filtered, _block(F.col("form"), blocks) == F.col("block")).where(set_bits)
    exact = listed.select(F.col("host").alias("suffix"), F.col("path").alias("prefix"), F.col("key").alias("rule"), "verdict")
    rules = (possible.join(exact, ["suffix", "prefix"]).groupBy("page_id", "host", "path")
             .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.length("suffix"))).alias("best"))
             .select(F.col("page_id").alias("judged_id"), F.col("host").alias("judged_host"),
                     F.col("path").alias("judged_path"), "best"))
    same = (F.col("page_id").eqNullSafe(F.col("judged_id")) & (F.col("host") == F.col("judged_host"))
            & (F.col("path") == F.col("judged_path")))
    return split.join(rules, same, "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))
