"""Filter choices (facets): distinct values per dimension, in one scan.

The dimensions are unpivoted to (dimension, value) rows and de-duplicated;
the distinct runs map-side first, so a hot value costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def facets(df: DataFrame, dims: list[str]) -> DataFrame:
    """Distinct (dimension, value) pairs of the given columns; null values are dropped."""
    long = df.select(*dims).unpivot([], dims, "dimension", "value")
    return long.where(F.col("value").isNotNull()).distinct()


def facets_union(frames: list[DataFrame], dims: list[str]) -> DataFrame:
    """Facets over several tables together (for example facts and targets)."""
    both = reduce(lambda a, b: a.unionByName(b), [f.select(*dims) for f in frames])
    return facets(both, dims)
