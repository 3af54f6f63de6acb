"""Reading and sizing tables, shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts; sizes the groups that one task holds in memory."""
    return docs.selectExpr("coalesce(sum(octet_length(text)), 0) AS n").first().n
