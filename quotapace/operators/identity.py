"""Seller identities: one stable id per person across spellings.

Sellers are typed by hand: case, spacing (no-break spaces included) and
accents in composed or decomposed form differ, and now and then a cell holds
a whole pasted list of names separated by '/'. Rows are first counted per
cell text, so everything after that runs on distinct texts, not rows.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quotapace.functions.text import UNICODE_WHITESPACE, strip_ws

LIST_SEPARATOR = "/"
_SPACES = re.compile(f"[{UNICODE_WHITESPACE}]+")


def seller_id(name: str) -> str:
    """The name without accents, in capitals, with single spaces."""
    bare = "".join(ch for ch in unicodedata.normalize("NFD", name) if unicodedata.category(ch)[0] != "M")
    return _SPACES.sub(" ", bare.upper()).strip(" ")


@F.pandas_udf(StringType())
def _seller_ids(names: pd.Series) -> pd.Series:
    return names.map(seller_id)


def seller_identities(facts: list[DataFrame]) -> DataFrame:
    """(spelling, seller_id, display_name, rows, list_rows), one row per distinct spelling.

    ``facts`` are export tables with row_id and seller. A spelling is one name
    of a cell, trimmed; names that are empty or made of accents alone are
    dropped. ``rows`` counts the facts whose cell holds the spelling, each
    once, and ``list_rows`` those of them with a list. The display name is the
    identity's most frequent spelling, of equally frequent ones the first in
    code point order.
    """
    sellers = reduce(DataFrame.unionByName, [df.select("row_id", "seller").distinct().select("seller") for df in facts])
    cells = sellers.where(F.col("seller").isNotNull()).groupBy("seller").agg(F.count("*").alias("n"))
    names = F.array_distinct(F.transform(F.split("seller", LIST_SEPARATOR), strip_ws))
    listed = F.when(F.contains("seller", F.lit(LIST_SEPARATOR)), F.col("n")).otherwise(0)
    spellings = (cells.select(F.explode(names).alias("spelling"), "n", listed.alias("listed"))
                 .groupBy("spelling").agg(F.sum("n").alias("rows"), F.sum("listed").alias("list_rows"))
                 .withColumn("seller_id", _seller_ids("spelling")).where("seller_id <> ''"))
    display = spellings.groupBy("seller_id").agg(
        F.min_by("spelling", F.struct(-F.col("rows"), "spelling")).alias("display_name"))
    return spellings.join(display, "seller_id").select("spelling", "seller_id", "display_name", "rows", "list_rows")
