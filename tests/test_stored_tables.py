"""Stored tables: separate sources, corrected rows, and streams stopped inside a micro-batch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quotapace import jobs
from quotapace.functions.dates import parse_iso_date
from quotapace.functions.metrics import projected_total
from quotapace.operators.coverage import duplicate_target_keys


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_total_projection_multiplies_first(spark):
    row = spark.range(1).select(projected_total(F.lit(15), F.lit(13), F.lit(26)).alias("p")).first()
    assert row.p == 30


def test_request_date_with_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2025-06-10",), ("2025-06-10\n",)], "d string")
    assert [r[0] for r in df.select(parse_iso_date("d")).collect()] == [dt.date(2025, 6, 10), None]


def test_blank_channels_are_not_both_spellings(spark):
    sheet = spark.createDataFrame([(1, None), (2, None)], "row_id long, channel string")
    keys = ", ".join(f"'x' AS {c}" for c in ("city", "channel", "region", "coordinator"))
    targets = spark.sql(f"SELECT id + 1 AS row_id, {keys}, 1D AS target FROM range(2)")
    assert duplicate_target_keys(sheet, targets).first().raw_channels is False


@pytest.mark.parametrize("job", [jobs.merge_signups_by_row_id, jobs.save_calendar, jobs.ingest_signups])
def test_each_source_has_its_own_table(spark, sf0001, odd, job):
    first = job(spark, odd)
    count = first.count()
    other = job(spark, sf0001).count()
    assert job(spark, sf0001).count() == other
    assert first.count() == count == job(spark, odd).count()
