"""Spreadsheet (XLSX) exports read as a Spark table.

Spark has no Excel source, so each workbook is read whole with the
``binaryFile`` source and decoded on an executor (the file is a zip of XML
parts; only the first sheet is read, row by row). A workbook cannot be split, so the
unit of parallelism is the file: each one is read and decoded in a task of its own,
and no file contents are shuffled.

Header names are trimmed and lower-cased; two headers that become equal, or
a missing required column, fail the job with a clear message.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from functools import cache
from itertools import islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotapace.functions.dates import cycle_start, parse_event_ts
from quotapace.functions.numbers import nan_to_null, numeric_text
from quotapace.functions.text import clean_key
from quotapace.sources.schemas import schema

#: Columns a sales workbook must carry (after trimming and lower-casing headers).
SALES_WORKBOOK_COLUMNS = ["event_date", "city", "channel", "region", "coordinator", "seller",
                          "revenue", "volume"]
#: Columns read as numbers; every other column is read as text.
NUMERIC_COLUMNS = {"revenue"}
#: Sheet rows held at a time.
BATCH_ROWS = 10_000

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_ROW, _CELL, _VALUE, _INLINE, _TEXT = (_NS + tag for tag in ("row", "c", "v", "is", "t"))
_COLUMN = re.compile("[A-Z]+")
_DIGITS = "0123456789"


# The decoder runs in Python workers; shipping this module's functions by
# value lets executors decode workbooks without the package installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class WorkbookError(ValueError):
    """A workbook whose header row cannot be mapped to the declared columns."""


@cache
def _column_index(letters: str) -> int | None:
    """Position of the column that a cell reference names, or None where it names none."""
    if not _COLUMN.fullmatch(letters):
        return None
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    if len(node) == 1 and node[0].tag == _TEXT:
        return node[0].text or ""
    return "".join([t.text or "" for t in node.iter(_TEXT)])


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    first = wb.find(f"{_NS}sheets/{_NS}sheet")
    rid = first.get(f"{_REL_NS}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise WorkbookError("workbook has no first sheet")


def read_sheet_rows(data: bytes | pa.Buffer) -> Iterator[list]:
    """The cell values of the first sheet, one row at a time (skipped cells as None)."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.iter(f"{_NS}si")]
        with zf.open(_first_sheet_path(zf)) as sheet:
            for _, node in ET.iterparse(sheet):
                if node.tag == _ROW:
                    yield _cell_values(node, shared)
                    node.clear()


def _cell_values(row: ET.Element, shared: list[str]) -> list:
    values: dict[int, object] = {}
    for c in row.iter(_CELL):
        col = _column_index(c.get("r", "").rstrip(_DIGITS))
        if col is None:
            col = len(values)
        kind = c.get("t")
        if kind == "inlineStr":
            values[col] = _text_of(c.find(_INLINE))
            continue
        v = c.find(_VALUE)
        if kind == "s" and v is not None:
            values[col] = shared[int(v.text)]
        elif kind in ("str", "e") and v is not None:
            values[col] = v.text
        elif kind == "b" and v is not None:
            values[col] = v.text == "1"
        elif v is not None and v.text is not None:
            values[col] = float(v.text)
    width = max(values) + 1 if values else 0
    return [values.get(i) for i in range(width)]


def map_headers(header: list, required: list[str]) -> dict[str, int]:
    """Required column -> position, from a header row; trimmed and lower-cased names."""
    seen: dict[str, int] = {}
    for i, h in enumerate(header):
        if h is None:
            continue
        name = str(h).strip().lower()
        if not name:
            continue
        if name in seen:
            raise WorkbookError(f"headers collide after trimming and lower-casing: {name!r}")
        seen[name] = i
    missing = [c for c in required if c not in seen]
    if missing:
        raise WorkbookError(f"required columns missing: {missing}")
    return {c: seen[c] for c in required}


def _as_text(v) -> str | None:
    if v is None or type(v) is str:
        return v
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return str(v)


def _as_number(v) -> float | None:
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, float):
        return v
    try:
        return float(str(v).strip())
    except ValueError:
        return None


def workbook_schema(required: list[str]) -> StructType:
    fields = ", ".join(f"{c} {'DOUBLE' if c in NUMERIC_COLUMNS else 'STRING'}" for c in required)
    return schema(f"source_file STRING, row_number BIGINT, {fields}")


def _decoder(required: list[str]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = read_sheet_rows(content.as_buffer())
                header = next(rows, None)
                if header is None:
                    continue
                name, where, done = posixpath.basename(path.as_py()), map_headers(header, required), 0
                while part := list(islice(rows, BATCH_ROWS)):
                    out = {"source_file": pa.array([name] * len(part), pa.string()),
                           "row_number": pa.array(range(done + 1, done + len(part) + 1), pa.int64())}
                    for c, i in where.items():
                        read, kind = (_as_number, pa.float64()) if c in NUMERIC_COLUMNS else (_as_text, pa.string())
                        # NaN is no number of a sheet and becomes null.
                        out[c] = pa.array([read(row[i]) if i < len(row) else None for row in part], kind, from_pandas=True)
                    done += len(part)
                    yield pa.RecordBatch.from_pydict(out)

    return decode


def read_workbooks(spark: SparkSession, folder: str,
                   required: list[str] = SALES_WORKBOOK_COLUMNS) -> DataFrame:
    """Raw rows of every ``*.xlsx`` in ``folder``: file name, row number and the declared columns."""
    # Spark packs small files into one task by these sizes; at one byte, each file gets its own.
    # They are set on a session beside the caller's, so that its other scans keep theirs.
    scan = spark.newSession()
    scan.conf.set("spark.sql.files.maxPartitionBytes", "1")
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        scan.conf.set(name, spark.conf.get(name))
    files = (scan.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path", "content").mapInArrow(_decoder(required), workbook_schema(required))


def clean_workbook_rows(raw: DataFrame) -> DataFrame:
    """Workbook rows cleaned by the ingest rules (keys, event time, cycle, revenue, volume)."""
    event_ts = parse_event_ts("event_date")
    return raw.select(
        "source_file", "row_number",
        event_ts.alias("event_ts"), cycle_start(event_ts).alias("cycle_start"),
        clean_key("city").alias("city"), clean_key("channel").alias("channel"),
        clean_key("region").alias("region"), clean_key("coordinator").alias("coordinator"),
        "seller", nan_to_null("revenue").alias("revenue"), "volume",
        numeric_text("volume").alias("volume_num"))
