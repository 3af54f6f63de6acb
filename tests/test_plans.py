"""Physical plan checks: pruning, pushdown, no Python in the report path."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotapace import jobs
from quotapace.operators.deliveries import compare_deliveries
from quotapace.operators.calendars import report_day_counts
from quotapace.operators.ingest import read_clean_table
from quotapace.operators.targets import clean_targets
from quotapace.plans import reports as R
from quotapace.plans.params import ReportParams
from quotapace.sources.tables import read_table
from quotapace.operators.ingest import clean_sales
from quotapace.operators.quality import deduplicate_reexports
from quotapace.plans import conversion, requests
from quotapace.sources.tables import Tables


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_reports_run_without_python(spark, sf001):
    for name in ("signups_by_city", "activations_by_city", "signups_by_seller",
                 "cancellations_by_city", "daily_signups_by_channel", "city_cycle_history",
                 "calendar_summary", "calendar_preview"):
        plan = _formatted(getattr(jobs, name)(spark, sf001))
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
            assert marker not in plan, (name, marker)


def test_city_report_reads_only_needed_columns(spark, sf001):
    plan = _formatted(jobs.signups_by_city(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "event_date" in line]
    assert schemas, plan
    for line in schemas:
        assert "loaded_at" not in line and "source_file" not in line and "volume" not in line


def test_load_time_filter_reaches_the_scan(spark, sf001):
    plan = _formatted(jobs.as_of_load_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThanOrEqual(loaded_at," in plan


def test_stored_clean_table_is_pruned_by_cycle(spark, sf001):
    jobs.ingest_signups(spark, sf001)
    clean = read_clean_table(spark, jobs.table_path(spark, sf001, "clean", "signups"), "signups")
    targets = clean_targets(read_table(spark, sf001, "signup_targets"))
    days = report_day_counts(read_table(spark, sf001, "calendars"), dt.date(2025, 6, 10))
    report = R.city_report(clean, targets, days, ReportParams(), deduplicate=False)
    plan = _formatted(report)
    pruned = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert pruned and all(">= 2025-05-25)" in line and "<= 2025-05-25)" in line for line in pruned)
    assert "GreaterThanOrEqual(event_ts,2025-05-25T00:00)" in plan
    assert report.count() == jobs.signups_by_city(spark, sf001).count()


def test_no_sort_based_deduplication_in_reports(spark, sf001):
    plan = _formatted(jobs.signups_by_city(spark, sf001))
    assert "partial_first" not in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_sample_counts_files_by_row_ids_alone(spark, sf0001):
    assert "ReadSchema: struct<row_id:bigint,source_file:string>" in _plan(jobs.sample_rows_for_audit(spark, sf0001))


def test_compared_deliveries_are_not_shuffled_by_file(spark):
    """Made-up deliveries, too large to be sent around by Spark's own choice."""
    old = spark.range(100).selectExpr("id AS row_id", "concat('made-up-', id % 5) AS source_file", "id * 2 AS revenue")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joins = [line for line in _plan(compare_deliveries(old, old.where("row_id <> 7"))).splitlines() if "LeftAnti" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_history_keeps_only_the_columns_it_counts(spark, sf0001):
    jobs.incremental_city_cycle_refresh(spark, sf0001)
    held = spark.read.parquet(f"{jobs.table_path(spark, sf0001, 'history', 'by_load')}/signups")
    assert set(held.columns) == set(jobs.HISTORY_FACTS)


def test_copies_are_dropped_in_the_shuffle_that_groups(spark, odd):
    signups = Tables(spark, odd).signups
    for df in (deduplicate_reexports(signups), conversion._numbered(clean_sales(signups))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_copies_count_once_in_requested_reports(spark, odd):
    signups = clean_sales(Tables(spark, odd).signups)
    periods = spark.sql("SELECT DATE'2025-03-01' AS start, DATE'2025-04-10' AS end")
    once, twice = (requests._period_actuals(rows, periods, False).agg(F.sum("actual"), F.sum("sellers")).first()
                   for rows in (signups, signups.union(signups)))
    assert once[0] > 0 and once == twice
