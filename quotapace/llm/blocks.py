"""Queries sent to all tasks in blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Vector components sent to the tasks at a time, 32 MB.
BLOCK_VALUES = 1 << 22


def query_blocks(queries: DataFrame, values: int = BLOCK_VALUES) -> Iterator[pa.Table]:
    """The rows of ``queries`` (vec_id, vector and others), in id order, about ``values`` components at a time."""
    total = queries.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks = math.ceil(total / values)
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        if len(part):
            yield part.combine_chunks()
