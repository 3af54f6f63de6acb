"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ["signups", "activations", "cancellations", "signup_targets", "activation_targets",
              "cancel_limits", "calendars", "calendar_previews"]


#: Spark type names and the DuckDB types they correspond to.
SPARK_TO_DUCKDB = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR",
                   "date": "DATE", "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN",
                   "array<string>": "VARCHAR[]", "array<bigint>": "BIGINT[]"}


def duckdb_relation(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con, con.sql(sql)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    _, rel = duckdb_relation(data_dir, sql)
    return list(rel.columns), rel.fetchall()


def assert_same_types(df, data_dir: str, sql: str) -> None:
    _, rel = duckdb_relation(data_dir, sql)
    spark_types = [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString())
                   for f in df.schema.fields]
    assert spark_types == [str(t) for t in rel.types], (df.columns, spark_types, rel.types)


def _norm(v):
    if isinstance(v, dt.datetime):
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and v is not None:
        f = float(v)
        return ("n", None if math.isnan(f) else f)
    return ("s", v)


def _key(row, float_cols):
    return tuple(repr(x) if i not in float_cols else "" for i, x in enumerate(row))


def assert_same_rows(columns, spark_rows, ref_columns, ref_rows, rel=1e-9, abs_=1e-9):
    assert list(columns) == list(ref_columns), (columns, ref_columns)
    assert len(spark_rows) == len(ref_rows), (len(spark_rows), len(ref_rows))
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    float_cols = {i for i in range(len(columns))
                  if any(x[i][0] == "n" and x[i][1] is not None and not float(x[i][1]).is_integer()
                         for x in a + b)}
    a.sort(key=lambda r: _key(r, float_cols))
    b.sort(key=lambda r: _key(r, float_cols))
    for ra, rb in zip(a, b):
        for i, (x, y) in enumerate(zip(ra, rb)):
            if x[0] == "n" and y[0] == "n" and x[1] is not None and y[1] is not None:
                assert math.isclose(x[1], y[1], rel_tol=rel, abs_tol=abs_), (columns[i], ra, rb)
            else:
                assert x == y, (columns[i], ra, rb)
